"""Tests for the column functions. All sample strings, including the malformed ones, are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import make_df, collect_sorted_rows
from wishlake.functions import cleaners, text, times, values
from wishlake.functions.documents import id_creation_seconds, make_document_id

CLEANERS = [
    cleaners.clean_timestamp,
    cleaners.clean_long_date,
    cleaners.clean_availability,
    cleaners.clean_rating,
]


def at(hour):
    return datetime(2021, 10, 5, hour, 15, 30)


# Each case is (raw text, expected with the original rule (compat=True), expected with the corrected rule).
TIMESTAMP_CASES = [
    ("2021-10-05 09:15:30.123456", at(9), at(9)),
    ("2021-10-05 09:15:30-03:00", at(9), at(9)),
    ("2021-10-05 12:15:30", at(0), at(12)),
    ("2021-10-05 15:15:30", None, at(15)),
    ("2021-10-05 00:15:30", None, at(0)),
    ("2021-10-05T09:15:30Z", None, at(9)),
    (
        "2018-11-04 12:30:00",
        datetime(2018, 11, 4, 0, 30),
        datetime(2018, 11, 4, 12, 30),
    ),
    ("2021-10-05 9:15:30.1", None, None),
    ("2021-10-05", None, None),
    (None, None, None),
]
LONG_DATE_CASES = [
    ("Item adicionado 15 de março de 2021", date(2021, 3, 15), date(2021, 3, 15)),
    ("Item adicionado 05 de outubro de 2021", date(2021, 10, 5), date(2021, 10, 5)),
    ("Item adicionado 5 de outubro de 2021", None, date(2021, 10, 5)),
    ("15 de Março de 2021", None, date(2021, 3, 15)),
    ("15 de 03 de 2021", date(2021, 3, 15), date(2021, 3, 15)),
    ("15 de março de 2021.", None, date(2021, 3, 15)),
    ("15 de março de 2021\nfim", date(2021, 3, 15), date(2021, 3, 15)),
    ("31 de fevereiro de 2021", None, None),
    ("115 de maio de 2021", date(2021, 5, 15), None),
    ("ontem", None, None),
    (None, None, None),
]
AVAILABILITY_CASES = [
    ("Disponível em 20/Outubro/2021.", date(2021, 10, 20), date(2021, 10, 20)),
    ("Disponível em 20/10/2021.", date(2021, 10, 20), date(2021, 10, 20)),
    ("Disponível em 20/out/2021.", None, None),
    ("Disponível em 20/10/2021", None, date(2021, 10, 20)),
    ("Estará em estoque em 20/10/2021.", None, date(2021, 10, 20)),
    ("Disponível em 5/outubro/2021.", None, date(2021, 10, 5)),
    ("Disponível em 20/10/21.", None, None),
    ("Disponível em breve.", None, None),
    ("Não disponível.", None, None),
    ("", None, None),
    (None, None, None),
]
RATING_CASES = [
    ("4.5 de 5 estrelas", 4.5, 4.5),
    ("4,5 de 5 estrelas", -1.0, 4.5),
    ("4.75", 4.7, 4.75),
    ("5", -1.0, 5.0),
    (" 4.5", 4.0, -1.0),
    ("5 de 5 estrelas", -1.0, 5.0),
    ("100 votos", 100.0, 100.0),
    ("sem nota", -1.0, -1.0),
    (None, -1.0, -1.0),
]


def evaluate(spark, inputs, *columns, data_type="string"):
    """Evaluate ``columns`` over ``x`` and return one tuple per input (a scalar for a single column), in input order."""
    rows = collect_sorted_rows(
        make_df(spark, f"n int, x {data_type}", enumerate(inputs)).select("n", *columns)
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    ("cleaner", "cases"),
    [
        (cleaners.clean_timestamp, TIMESTAMP_CASES),
        (cleaners.clean_long_date, LONG_DATE_CASES),
        (cleaners.clean_promised_date, AVAILABILITY_CASES),
        (cleaners.clean_rating, RATING_CASES),
    ],
)
def test_cleaners_parse_known_inputs(spark, either_ansi_mode, cleaner, cases):
    assert (
        evaluate(
            spark,
            [raw for raw, _, _ in cases],
            "x",
            cleaner("x", compat=True),
            cleaner("x"),
        )
        == cases
    )


def test_non_null_availability_message_means_out_of_stock(spark):
    assert evaluate(
        spark, [None, "", "Volta em 1/2/2019"], cleaners.clean_availability("x")
    ) == [
        {"is_available": True, "availability_date": None},
        {"is_available": False, "availability_date": None},
        {"is_available": False, "availability_date": date(2019, 2, 1)},
    ]


def test_month_names_are_configurable(spark):
    spanish_months = "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre".split()
    parsed = evaluate(
        spark,
        ["3 de enero de 2020", "3 de janeiro de 2020"],
        cleaners.clean_long_date("x", spanish_months),
    )
    assert parsed == [date(2020, 1, 3), None]
    with pytest.raises(ValueError, match="twelve"):
        cleaners.clean_long_date("x", spanish_months[:11])


FRAGMENTS = st.sampled_from(
    [" de ", " em ", *"/.-:T \n0", "02", "31", "2020", "maio", "9" * 400]
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=2), max_size=12).map("".join), min_size=30
    )
)
def test_cleaners_do_not_raise_on_arbitrary_text(spark, texts):
    columns = [
        cleaner("x", compat=compat) for cleaner in CLEANERS for compat in (False, True)
    ]
    assert len(evaluate(spark, texts, *columns)) == len(texts)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=30))
def test_formatted_dates_and_timestamps_round_trip(spark, timestamps):
    formatted_dates = [
        f"{ts.day} de {cleaners.PORTUGUESE_MONTHS[ts.month - 1].title()} de {ts.year:04d}"
        for ts in timestamps
    ]
    assert evaluate(spark, formatted_dates, cleaners.clean_long_date("x")) == [
        ts.date() for ts in timestamps
    ]
    parsed = evaluate(
        spark, [ts.isoformat() for ts in timestamps], cleaners.clean_timestamp("x")
    )
    assert parsed == [ts.replace(microsecond=0) for ts in timestamps]


def test_date_and_number_parsers_return_null_for_malformed_input(spark):
    raw_dates = [
        "2020-02-29",
        "2020-2-9",
        "2019-02-29",
        "2020-02-29 ",
        "2020",
        "0000-01-01",
    ]
    assert evaluate(spark, raw_dates, cleaners.parse_iso_date("x")) == [
        date(2020, 2, 29),
        *[None] * 5,
    ]
    assert evaluate(
        spark, raw_dates[:2], cleaners.parse_iso_date("x", two_digits=False)
    ) == [date(2020, 2, 29), date(2020, 2, 9)]
    assert evaluate(
        spark, [" 4. ", "1e2", "4,5", "", None], cleaners.to_double("x")
    ) == [4.0, 100.0, None, None, None]
    may_date = cleaners.date_from_parts(col("x"), lit("maio"), lit("2020"))
    assert evaluate(spark, ["1", "", None], may_date) == [date(2020, 5, 1), None, None]


def test_flags_and_lookups(spark):
    flags = (values.flag_absent("x"), values.flag_present("x"))
    assert evaluate(spark, [None, ""], *flags) == [(True, False), (False, True)]
    assert evaluate(
        spark, ["a", "A", "ab", None], values.recode_values("x", {"a": "1"})
    ) == ["1", "A", "ab", None]
    assert evaluate(spark, ["", None], values.fill_sentinel("x", "none")) == [
        "",
        "none",
    ]
    conditional_value = values.value_unless("x", lit(1))
    assert evaluate(
        spark, [True, False, None], conditional_value, data_type="boolean"
    ) == [None, 1, None]
    amounts = [0.01, 0.0, -1.0, inf, nan, None]
    assert evaluate(spark, amounts, values.usable_amount("x"), data_type="double") == [
        0.01,
        *[None] * 5,
    ]


def test_dst_gaps_and_overlaps_use_pre_transition_offset(spark):
    local_times = [
        datetime(2018, 11, 4, 0, 30),
        datetime(2018, 11, 4, 1, 30),
        datetime(2019, 2, 16, 23, 30),
    ]
    utc_times = evaluate(
        spark,
        local_times,
        times.convert_zone("x", times.STAGING_ZONE, "UTC"),
        data_type="timestamp_ntz",
    )
    assert [utc - local for utc, local in zip(utc_times, local_times, strict=True)] == [
        timedelta(hours=n) for n in (3, 2, 2)
    ]


def test_timestamp_ntz_functions_ignore_session_time_zone_dst_gap(spark):
    gap_ts = datetime(2018, 11, 4, 0, 30, 15, 900000)
    period_starts = [times.period_start("x", grain) for grain in times.TIME_GRAINS]
    (row,) = evaluate(
        spark,
        [gap_ts],
        times.format_timestamp_seconds("x"),
        times.to_epoch_seconds("x"),
        *period_starts,
        data_type="timestamp_ntz",
    )
    assert row[:2] == (
        "2018-11-04 00:30:15",
        int(gap_ts.replace(tzinfo=UTC).timestamp()),
    )
    assert row[2:5] == (
        datetime(2018, 11, 4, 0, 30, 15),
        datetime(2018, 11, 4, 0, 30),
        datetime(2018, 11, 4),
    )
    assert row[5:] == (
        date(2018, 11, 4),
        date(2018, 10, 29),
        date(2018, 11, 1),
        date(2018, 10, 1),
        date(2018, 1, 1),
    )


def test_timezone_aware_literal_is_converted_to_utc(spark):
    aware_ts = datetime(2019, 3, 1, 21, tzinfo=timezone(timedelta(hours=-3)))
    assert evaluate(spark, [None], times.timestamp_ntz_lit(aware_ts)) == [
        datetime(2019, 3, 2)
    ]


def test_page_text_and_slugs(spark):
    assert evaluate(
        spark, [" &amp;lt;a&gt;&nbsp;\t", "\u00a0"], text.visible_text("x")
    ) == ["&lt;a>", "\u00a0"]
    assert evaluate(
        spark, ["2 desde R$ 1.234,56", "R$ 12", None], text.parse_reais("x")
    ) == [1234.56, None, None]
    titles = ["Ação & Reação!", "Ac\u0327a\u0303o & reação", "2ª Edição", "🎲", None]
    assert evaluate(spark, titles, text.slugify("x")) == [
        "acao-reacao",
        "acao-reacao",
        "2-edicao",
        "",
        None,
    ]


def test_document_ids_encode_creation_time(spark):
    document_id = make_document_id(col("x"), "n")
    epoch_seconds = [0, 1_541_291_400, 2**32 - 1]
    assert (
        evaluate(
            spark, epoch_seconds, id_creation_seconds(document_id), data_type="bigint"
        )
        == epoch_seconds
    )
