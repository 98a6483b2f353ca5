"""Small test tables in which nearly every value is an edge case. All data, including malformed text, is synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import SCHEMAS, make_arrow_table

EDGE_CASE_AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -5.0,
    0.1 + 0.2,
    49.99,
    50.0,
    50.0,
    75.5,
    99.9,
    999.99,
    1000.0,
    1e6,
]
EDGE_CASE_DECIMALS = [
    None,
    Decimal("0.00"),
    Decimal("-1.00"),
    Decimal("50.00"),
    Decimal("50.00"),
    Decimal("99999999.99"),
]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "Dados",
    "Dados",
    "dados",
    "Dados ",
    "Família",
    "Fami\u0301lia",
    "\uff5e",
    "🎲",
]
EDGE_CASE_TITLES = [
    None,
    "",
    " Ação & Reação! ",
    "Ac\u0327a\u0303o",
    'a,"b"\\',
    "two\r\nlines\n",
    "\r",
    "🎲",
    "İß",
    "x" * 5000,
]
EDGE_CASE_CRAWL_TIMES = [
    None,
    "",
    "2018-12-01",
    " 2018-12-01 09:00:00",
    "2019-02-30 09:00:00",
    "2018-12-01 24:00:00",
    "2018-12-01 09:00:60",
    "2018-12-01t09:00:00",
    "\uff12018-12-01 09:00:00",
    "0000-01-01 09:00:00",
    "2018-11-04 00:30:00",
    "2019-02-16 23:30:00.5",
    "2018-12-01T12:00:00.123Z",
    "2018-12-01 12:00:00+05:45",
    "2018-12-01 12:00:00-18:00",
    "2018-12-01 12:00:00+18:01",
    "2018-12-01 12:00:00-03:00\n",
    "2018-11-30 23:57:00",
    "2018-12-01 00:02:00",
    "2018-12-01 00:07:01",
]
EDGE_CASE_ADDED_DATES = [
    None,
    "ontem",
    "Item adicionado 05 de março de 2018",
    "5 de MARÇO de 2018.",
    "05 de marc\u0327o de 2018",
    "05\u00a0de maio de 2018",
    "115 de maio de 2018",
    "31 de fevereiro de 2018 ou 01 de março de 2018",
    "15 de 3 de 2018",
    "15 de 003 de 2018",
    "15 de 13 de 2018",
    "15 de 12 de 2018\nobrigado",
    "15 de janeiro de 20190",
    "15 de de de 2018",
]
EDGE_CASE_AVAILABILITY_MESSAGES = [
    "",
    "Não disponível.",
    "Disponível em 20/Dezembro/2018.",
    "DISPONÍVEL EM 20/DEZEMBRO/2018.",
    "Disponível em 5/1/2019",
    "Disponível em 20/10/18.",
    "Disponível em 20/12/2018/x. Reserve.",
    "Estará em estoque em 02/12/2018.",
    "Disponível em 31/11/2018.",
    "Disponível em 20/12/2018\n.",
]
EDGE_CASE_RATINGS = [
    None,
    "",
    "4.5 de",
    "4,5 de",
    "4.75",
    "5",
    " 4.5",
    "100 votos",
    "-1 ",
    "1e2",
    ".5 ",
    "3.\n",
    "2.9",
    "٣.٥",
]
EDGE_CASE_JSON_BODIES = [
    None,
    "",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    '[{"_id": {"$oid": "a"}}]',
    '{"_id": "a"}',
    '{"_id": {"$oid": 5}}',
    '{"_id": {"$oid": null}}',
    '{"_ID": {"$oid": "a"}}',
    '{"_id": {"$oid": "a"}, "title": "cut',
    '{"_id": {"$oid": "a"}} trailing',
    '{"_id": {"$oid": "a"}}{"_id": {"$oid": "b"}}',
    '{"_id": {"$oid": "a"}},{"_id": {"$oid": "b"}}',
    '{"_id": {"$oid": "a"}}]',
    "{'_id': {'$oid': 'a'}}",
    '{"_id": {"$oid": "a"}, "unknown": 007}',
    '{"_id": {"$oid": "a"}, "unknown": "\\x"}',
    ' {"_id": {"$oid": ""}, "title": ""}\n',
    '{"\\u005fid": {"$oid": "a"}, "ti\\u0074le": "\\u00e7\\ud83c\\udfb2", "Title": "other", "createdat": "other"}',
    '{"_id": {"$oid": "a"}, "price": 1e2, "review_count": 1e2, "wishlist_id": 1.0, "": 1, "a.b": {"c": []}}',
    '{"_id": {"$oid": "a"}, "price": "NaN", "product_id": 9223372036854775808, "review_count": -9223372036854775808}',
    '{"_id": {"$oid": "a"}, "price": 0.1234567890123456789, "offers": {"seller": "not in an array"}}',
    '{"_id": {"$oid": "a"}, "offers": "[{}]"}',
]
EDGE_CASE_JSON_VALUES = [
    None,
    True,
    3,
    2**31,
    12.5,
    "12",
    "",
    "Dados",
    "2018-12-01 15:00:00",
    [1],
    {"price": 1},
]
EDGE_CASE_CSV_LINES = [
    "1,Plain,10.50,3,2018-12-05",
    '"2","Quoted, with ""quotes""","7","0","2019-01-02"',
    ",,,,",
    '"","","","",""',
    "1, padded ,40,1,2018-12-01",
    "1,back\\slash,1.5,1,",
    '1,"' + 'long ""' * 3000 + '",1,1,',
    "",
    " \t",
    "product_id,title,price,stock,valid_from",
    "1,too,few",
    "1,too,1,1,2018-12-05,many",
    '1,stray"quote,1,1,',
    '1,"unclosed,1,1,',
    '1,"closed"early,1,1,',
    '1,local,"12,90",1,',
    "1,precise,1.999,1,",
    "1,large,123456789,1,",
    "-1,signed,1,1,",
    " 1,spaced,1,1,",
    "1234567890123456789,long id,1,1,",
    "1,impossible,1,1,2019-02-30",
    "1,short date,1,1,2019-2-3",
]
EDGE_CASE_HTML_FRAGMENTS = [
    '<li data-product="1"><span class="title"> &amp;lt;A&gt;&nbsp;\n</span><span class="price">1.234,567</span></li>',
    '<li data-product="007"><span class="title"></span><span class="title">second</span>\n</li>',
    '<li data-product="2"><span class="title"><b>bold</b></span><span class="availability">\u00a0</span></li>',
    '<li data-product="3"><span class="stars">4,5</span><span class="delivery">grátis</span>',
    '<li data-product="4"><span class="sellers">2 desde R$&nbsp;0,00</span><span class="added">&copy;</span></li>',
    '<li data-product=""><span class="title">no id</span></li>',
    '<li data-product="1234567890123456789"></li>',
    '<LI data-product="5"></LI>',
    '<span class="price">R$ 1,00</span>',
]
EDGE_CASE_TIMESTAMPS = [
    datetime(2018, 10, 31, 23, 59, 59, 999999),
    datetime(2018, 11, 1),
    datetime(2018, 11, 4, 0, 30),
    datetime(2018, 11, 4, 2, 59, 59, 500000),
    datetime(2018, 11, 30, 23, 59, 59),
    *(datetime(2018, 12, day) for day in (1, 2, 3, 5, 8)),
    datetime(2019, 1, 1),
    datetime(2019, 2, 1),
    datetime(2019, 2, 17, 2, 30),
    datetime(2019, 2, 28),
    datetime(2019, 3, 1),
]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, with hot keys (product 1, wishlist 1), orphaned foreign keys and duplicates."""
    rng = Random(seed)
    pick = rng.choice

    def skewed_key(count: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randrange(count + 2)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def make_document_id() -> str:
        return pick(
            [f"5bde3a00{rng.randrange(300):016x}"] * 9
            + ["FFFFFFFF" + "A" * 16, "5bde3a00", "a", ""]
        )

    def make_crawl_time() -> str:
        valid_time = datetime(2018, 11, 25) + timedelta(
            days=rng.randrange(20), seconds=150 * rng.randrange(9)
        )
        return pick([pick(EDGE_CASE_CRAWL_TIMES), str(valid_time), str(valid_time)])

    def make_offer():
        delivery = pick(
            [
                {
                    "price": pick(EDGE_CASE_JSON_VALUES),
                    "days": pick(EDGE_CASE_JSON_VALUES),
                },
                pick(EDGE_CASE_JSON_VALUES),
            ]
        )
        fields = {
            name: pick(EDGE_CASE_JSON_VALUES) for name in ("seller", "price", "used")
        }
        return pick([{**fields, "delivery": delivery}, pick(EDGE_CASE_JSON_VALUES)])

    def make_document() -> str:
        names = (
            "product_id",
            "title",
            "category",
            "price",
            "createdAt",
            "availability",
            "review_stars",
        )
        fields = {name: pick(EDGE_CASE_JSON_VALUES) for name in rng.sample(names, 5)}
        return json.dumps(
            {
                **fields,
                "_id": {"$oid": make_document_id()},
                "offers": [make_offer() for _ in range(pick([0, 4]))],
            }
        )

    def make_csv() -> str:
        lines = [
            pick(["", "\ufeff"]) + EDGE_CASE_CSV_LINES[9],
            *rng.sample(EDGE_CASE_CSV_LINES, 15),
            *pick([[], [""]]),
        ]
        return pick(["\n", "\r\n"]).join(lines)

    def make_product_values() -> tuple:
        return (
            pick([None, "", "Same", "Same "]),
            pick([None, "Jogos"]),
            maybe_null(skewed_key(20)),
            pick(EDGE_CASE_DECIMALS),
        )

    def make_listing(index: int) -> tuple:
        load_index = rng.randrange(len(EDGE_CASE_TIMESTAMPS))
        metadata = (
            pick("a\uff5e🎲") + str(index),
            EDGE_CASE_TIMESTAMPS[load_index],
            load_index // 2,
            None,
            make_document_id(),
        )
        listing_fields = (
            maybe_null(skewed_key(12)),
            maybe_null(skewed_key(30)),
            pick(EDGE_CASE_TITLES),
            pick(EDGE_CASE_CATEGORIES),
            pick(EDGE_CASE_AMOUNTS),
        )
        text_fields = (
            make_crawl_time(),
            pick(EDGE_CASE_ADDED_DATES),
            pick([None, pick(EDGE_CASE_AVAILABILITY_MESSAGES)]),
            pick(EDGE_CASE_RATINGS),
        )
        return (
            *metadata,
            *listing_fields,
            *text_fields,
            maybe_null(index),
            pick(EDGE_CASE_AMOUNTS),
            pick(EDGE_CASE_AMOUNTS),
        )

    def make_product(product_id: int) -> tuple:
        is_active = maybe_null(product_id % 4 > 0)
        replaced_by = pick([None, product_id + 1, skewed_key(30)])
        return (
            product_id,
            *make_product_values(),
            pick(EDGE_CASE_TIMESTAMPS[:4]),
            make_date(),
            is_active,
            replaced_by,
            pick(EDGE_CASE_TITLES),
        )

    def make_change(index: int) -> tuple:
        operation = pick(["insert", "update", "update", "delete", "DELETE"])
        values = pick([("Same", None, 1, None), make_product_values()])
        return (
            index**5,
            rng.randrange(6),
            pick(EDGE_CASE_TIMESTAMPS),
            operation,
            skewed_key(35),
            *values,
        )

    def make_rule(rule_id: int) -> tuple:
        metric = pick(
            [
                None,
                "Listings",
                *("listings", "unavailable_share", "min_price", "max_price") * 3,
            ]
        )
        comparator = pick([None, "=", "<", "<=", ">", ">=", "==", "!="])
        threshold = pick([None, nan, inf, 0.0, 0.5, 5.0, 50.0])
        category = pick([*EDGE_CASE_CATEGORIES, None, "unused"])
        is_active = pick([None, False, True, True, True, True])
        days = (
            pick([None, -1, 0, 1, 3, 2**31 - 1]),
            pick([None, -1, 0, 1, 28, 100_000]),
        )
        return (
            rule_id,
            f"rule {rule_id}",
            metric,
            category,
            comparator,
            threshold,
            is_active,
            *days,
        )

    def make_log(log_id: int) -> tuple:
        start = pick(EDGE_CASE_TIMESTAMPS)
        end = start + timedelta(seconds=pick([-1, 0, 0.000001, 5400]))
        return (
            log_id,
            skewed_key(90),
            pick(EDGE_CASE_TIMESTAMPS),
            maybe_null(start),
            maybe_null(end),
            pick(["error", "Error", "success"]),
            None,
        )

    def make_date() -> date | None:
        return maybe_null(date(2018, 11, 25) + timedelta(days=rng.randrange(20)))

    listings = [make_listing(index) for index in range(900)]
    changes = [make_change(index) for index in range(-20, 200)]
    bodies = [*EDGE_CASE_JSON_BODIES, *(make_document() for _ in range(120))]
    stored_at = [
        None,
        datetime(2019, 3, 8),
        datetime(2019, 3, 8, 0, 0, 0, 1),
        datetime(2019, 3, 12),
    ]
    statuses = [None, 404, 200, 200, 200, 200]
    return {
        "bronze_listings": listings + rng.choices(listings[:20], k=60),
        "staged_documents": [
            (n, n % 3, EDGE_CASE_TIMESTAMPS[n % 3], pick(stored_at), body)
            for n, body in enumerate(bodies)
        ],
        "crawled_pages": [
            (
                n,
                maybe_null(skewed_key(12)),
                "url",
                pick(EDGE_CASE_TIMESTAMPS),
                pick(statuses),
                maybe_null("".join(rng.sample(EDGE_CASE_HTML_FRAGMENTS, n % 9))),
            )
            for n in range(40)
        ],
        "uploaded_files": [
            (n, "sheet.csv", maybe_null(pick("AB")), pick(EDGE_CASE_TIMESTAMPS), text)
            for n, text in enumerate(
                [None, "", "header only", *(make_csv() for _ in range(12))]
            )
        ],
        "products": [make_product(product_id) for product_id in range(1, 30)],
        "product_changes": changes + rng.choices(changes, k=20),
        "wishlists": [
            (
                n,
                pick(EDGE_CASE_TITLES),
                pick([None, "SP", "sp"]),
                pick(EDGE_CASE_DECIMALS),
                EDGE_CASE_TIMESTAMPS[0],
                pick([None, None, *EDGE_CASE_TIMESTAMPS[-2:]]),
            )
            for n in range(-2, 12)
        ],
        "price_watches": [
            (
                2**63 - n,
                skewed_key(12),
                skewed_key(35),
                pick(EDGE_CASE_AMOUNTS),
                make_date(),
                make_date(),
            )
            for n in range(1, 81)
        ],
        "categories": [
            (
                n,
                pick([None, n - 1, n - 1, skewed_key(20)]),
                pick([None, "", "A > B", "C"]),
            )
            for n in range(1, 20)
        ],
        "alert_rules": [make_rule(rule_id) for rule_id in range(90)],
        "report_logs": [make_log(log_id) for log_id in range(300)],
    }


def write_data_folder(folder: Path, tables: Mapping[str, list[tuple | dict]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
