"""Fuzz tests comparing the strict parsers with Python reference implementations on corrupted synthetic input."""

import json
import re
import unicodedata
from datetime import date
from decimal import Decimal
from random import Random

from tests.awkward_tables import (
    EDGE_CASE_JSON_BODIES,
    EDGE_CASE_CSV_LINES,
    EDGE_CASE_TIMESTAMPS,
)
from tests.support import SCHEMAS, make_df, collect_sorted_rows
from wishlake.functions.text import slugify
from wishlake.sources.documents import (
    explode_document_offers,
    read_documents,
    get_rejected_lines,
)
from wishlake.sources.uploads import PRICE_SHEET_SCHEMA, parse_csv_lines


def generate_corrupted_inputs(originals, alphabet, count=4000):
    """Yield copies of the originals with up to three characters inserted, replaced or removed."""
    rng = Random(11)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*alphabet, ""])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def test_json_parsing_matches_reference(spark):
    valid_json = '{"_id":{"$oid":"a1"},"title":"t\\u00e7\\n","price":12.50,"review_count":-37,"offers":[{"n":[1e3,null]}]}'
    bodies = list(
        generate_corrupted_inputs(
            [valid_json] * 60 + [body for body in EDGE_CASE_JSON_BODIES if body],
            "{}[]\",:\\ \t\n\x0c\x00/'+-.eE019ç",
        )
    )

    def reject_constant(constant):
        raise ValueError(constant)

    def expected_row(body):
        try:
            document = json.loads(body, parse_constant=reject_constant)
            document_id = document["_id"]["$oid"]
        except (ValueError, KeyError, TypeError):
            return None
        title, price, count = (
            document.get(name) for name in ("title", "price", "review_count")
        )
        return type(document_id) is str and (
            document_id,
            title.encode(errors="replace").decode() if type(title) is str else None,
            float(price) if type(price) in (int, float) else None,
            count if type(count) is int and -(2**63) <= count < 2**63 else None,
        )

    staged_df = make_df(
        spark,
        SCHEMAS["staged_documents"],
        [(n, 1, EDGE_CASE_TIMESTAMPS[0], None, text) for n, text in enumerate(bodies)],
    )
    parsed_df = read_documents(staged_df).select(
        "line_id", "_id", "title", "price", "review_count"
    )
    assert collect_sorted_rows(parsed_df) == [
        (line_id, *row) for line_id, row in enumerate(map(expected_row, bodies)) if row
    ]
    rejected_ids = [
        (line_id,) for line_id, body in enumerate(bodies) if not expected_row(body)
    ]
    assert (
        collect_sorted_rows(get_rejected_lines(staged_df).select("line_id"))
        == rejected_ids
    )
    assert set(
        collect_sorted_rows(explode_document_offers(staged_df).select("line_id"))
    ).isdisjoint(rejected_ids)


def test_csv_parsing_matches_reference(spark):
    lines = list(
        generate_corrupted_inputs(EDGE_CASE_CSV_LINES[:6], '"""",,, \t\r\\.-019ç')
    )

    def split_fields(line):
        fields, in_quotes = [""], False
        for character in line:
            in_quotes ^= character == '"'
            if character == "," and not in_quotes:
                fields.append("")
            else:
                fields[-1] += character
        return fields

    def unquote_field(field):
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        if '"' in (field[1:-1].replace('""', "") if is_quoted else field):
            raise ValueError(field)
        return field[1:-1].replace('""', '"') if is_quoted else field

    def parse_value(text, pattern, convert):
        if text and not re.fullmatch(pattern, text, re.ASCII | re.DOTALL):
            raise ValueError(text)
        return convert(text) if text else None

    patterns = (r"\d{1,18}", ".*", r"\d{1,8}(\.\d\d?)?", r"\d{1,9}", r"\d{4}-\d\d-\d\d")
    column_specs = list(
        zip(patterns, (int, str, Decimal, int, date.fromisoformat), strict=True)
    )

    def expected_row(line):
        try:
            pairs = zip(split_fields(line), column_specs, strict=True)
            return (
                *(parse_value(unquote_field(field), *spec) for field, spec in pairs),
                None,
            )
        except ValueError:
            return (*[None] * 5, line)

    parsed_df = parse_csv_lines(
        make_df(spark, "n int, line string", enumerate(lines)), PRICE_SHEET_SCHEMA
    )
    assert collect_sorted_rows(parsed_df) == [
        (line_id, *expected_row(line)) for line_id, line in enumerate(lines)
    ]


def test_slugify_matches_reference(spark):
    alphabet = [
        chr(code_point)
        for code_point in (
            *range(0x500),
            *range(0x1E00, 0x2200),
            0xAC00,
            0xFE0F,
            0x1F3B2,
        )
    ]
    titles = list(generate_corrupted_inputs(["Jogo", ""], alphabet))

    def expected_slug(title):
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFD", title)
            if unicodedata.category(char) != "Mn"
        )
        return re.sub("[^a-z0-9]+", "-", unaccented.lower()).strip("-")

    slugs_df = make_df(spark, "n int, title string", enumerate(titles)).select(
        "n", slugify("title")
    )
    assert collect_sorted_rows(slugs_df) == list(enumerate(map(expected_slug, titles)))
