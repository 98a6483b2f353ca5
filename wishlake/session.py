"""Spark session setup for connecting to a lake."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from wishlake.lake import Lake
from wishlake.lake.delta import DELTA_SETTINGS


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible store. Without keys, Hadoop's default credential chain is used."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> ObjectStore | None:
        """Build the settings from the ``WISHLAKE_S3_*`` variables, or return None if no endpoint is set."""
        endpoint = environment.get("WISHLAKE_S3_ENDPOINT")
        if not endpoint:
            return None
        return cls(
            endpoint,
            environment.get("WISHLAKE_S3_ACCESS_KEY"),
            environment.get("WISHLAKE_S3_SECRET_KEY"),
            environment.get("WISHLAKE_S3_PATH_STYLE", "true").lower() == "true",
        )

    def hadoop_options(self) -> dict[str, str]:
        options = {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.path.style.access": str(self.path_style).lower(),
        }
        return {name: value for name, value in options.items() if value is not None}


def lake_session(
    root: str, store: ObjectStore | None = None, delta: bool = False
) -> Lake:
    """Open the lake at ``root``, starting a Spark session if none is running.

    ``root`` can be any Hadoop-compatible URI, so it is all that differs between environments. ``delta`` enables the
    Delta Lake extension, whose JAR must be on the classpath.
    """
    options = store.hadoop_options() if store else {}
    # A new SparkContext needs the spark.hadoop prefix on Hadoop options; a running session takes them unprefixed.
    settings = options | {
        f"spark.hadoop.{name}": value for name, value in options.items()
    }
    return Lake(
        SparkSession.builder.config(
            map=settings | (DELTA_SETTINGS if delta else {})
        ).getOrCreate(),
        root,
    )
