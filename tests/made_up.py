"""Small test tables covering edge cases. All texts, URLs and requests are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewatch.sources import schemas

POSITIVE_PHRASES = (
    "absolutely amazing",
    "I love it",
    "great lamp",
    "works very well",
    "not bad at all",
)
NEGATIVE_PHRASES = (
    "terrible product",
    "waste of money",
    "not a good lamp",
    "it broke",
    "bad smell",
)
NEUTRAL_PHRASES = (
    "I bought this product",
    "the lamps came today",
    "a glass shade",
    "for my desk",
)

# Deliberately corrupted, blank and non-English texts.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t",
    "12345 !!!",
    "a i x",
    "GREAT\u00a0LAMP",
    "İt is \u212aind",
    "caf\u00c3\u00a9",
    "see http://shop.example/a?b=1\u2003great",
    "ask @élodie #sale_2 F# major",
    "很好 😀 bad",
    "line\nbreak\r\n<br/>love it",
    "bad bad bad great",
    "😀" * 120 + " great",
    "great lamp " * 3000,
)

REVIEW_SCHEMA = f"review_id bigint, product_id bigint, {schemas.REVIEW_RECORD_SCHEMA}"
HOUSE_SCHEMA = (
    "house_id bigint, neighborhood string, house_style string, garage_type string, "
    "fireplace_type string, pool_type string, overall_qual bigint, year_built bigint, "
    "gr_liv_area bigint, lot_area double, lot_frontage double, basement_area double, "
    "garage_cars bigint, dwellings bigint, energy_score double, central_air boolean, "
    "listed_on date, sale_price double"
)
FILE_SCHEMA = "file_id bigint, file_name string, file_bytes binary"
BIG_ID = 2**62

MODEL_VERSIONS = [("v1", 1, 0.25), ("v2", 2, -0.125), ("v3", 3, 0.0)]
TERMS = {
    "great": (1.5, 3.0),
    "lamp": (1.0, 0.1),
    "bad": (2.0, -2.5),
    "not bad": (3.0, 4.0),
    "love it": (2.5, 2.0),
    "terrible": (2.2, -4.0),
    "not good": (2.8, -3.5),
    "it": (1.1, -0.2),
    "waste of money": (3.5, -5.0),
    "product": (1.2, 0.0),
}
STOP_WORDS = ("a", "at", "for", "i", "it", "my", "of", "the", "this")


def review_text(rng: random.Random, rating: int | None) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TEXTS[:-1])
    sentiment_phrases = (
        POSITIVE_PHRASES if (rating == 2) != (rng.random() < 0.05) else NEGATIVE_PHRASES
    )
    return (
        ". ".join(
            rng.sample(sentiment_phrases, 2)
            + rng.sample(NEUTRAL_PHRASES, rng.randrange(3))
        )
        + "!"
    )


def make_reviews(count: int = 600) -> list[tuple]:
    rng, rows = random.Random(1), []
    for index in range(count):
        rating = rng.choice([1, 2] * 8 + [None, 0, 5])
        text = (
            EDGE_CASE_TEXTS[index]
            if index < len(EDGE_CASE_TEXTS)
            else review_text(rng, rating)
        )
        product_id = rng.choice([7, 7, 7, None, *range(10, 14), 100 + index])
        rows.append(
            (
                BIG_ID + 8 * index,
                product_id,
                rating,
                rng.choice([None, "", "Lamp"]),
                text,
            )
        )
    return rows


def feed() -> list[tuple]:
    rng, rows = random.Random(2), []
    for index in range(120):
        received_at = datetime(2025, 2, 15) + timedelta(hours=index)
        written_at = rng.choice(
            [None, received_at, received_at, datetime(2025, 2, 14, 23, 59, 59)]
        )
        rating = rng.choice([1, 2, None, 3])
        text = (
            EDGE_CASE_TEXTS[index]
            if index < len(EDGE_CASE_TEXTS)
            else review_text(rng, rating)
        )
        review_id = BIG_ID + 4 * rng.randrange(50)
        product_id = rng.choice([7, 7, 10, None, 99])
        channel = rng.choice(["web", "Web", "web ", None])
        message = (
            index,
            review_id,
            product_id,
            channel,
            written_at,
            received_at,
            rating,
            None,
            text,
        )
        rows += [message] * rng.choice([1, 1, 1, 3])
    null_text_message = (
        500,
        1,
        11,
        "app",
        None,
        datetime(2025, 3, 1, 23, 59, 59),
        2,
        "",
        None,
    )
    rows += [null_text_message] + [rows[30]] * 80
    rng.shuffle(rows)
    return rows


def make_houses() -> list[tuple]:
    rng, rows = random.Random(3), []
    for index in range(300):
        area = rng.randrange(600, 3000)
        quality = rng.randrange(12)
        neighborhood = rng.choice(
            ["Élan", "élan", "Oak ", "Oak", "", None, "None", f"rare {index}"]
        )
        price = round(
            90.0 * area
            + 9000 * quality
            + 3e4 * (neighborhood == "Oak")
            + rng.gauss(0, 5e3),
            2,
        )
        rows.append(
            (
                -50 + 3 * index,
                neighborhood,
                rng.choice(["flat", "a=b", None]),
                "attached",
                None,
                rng.choice([None] * 9 + ["indoor"]),
                rng.choice([quality] * 9 + [None]),
                rng.choice([1950, 1980, 2060, None]),
                rng.choice([area] * 30 + [None, -9, 9000]),
                rng.lognormvariate(9, 1),
                rng.choice([50.5, 60.0, math.nan, None]),
                rng.choice([0.0, -0.0, 800.0]),
                rng.randrange(3),
                rng.choice([1, None]),
                rng.choice([None, math.nan]),
                rng.choice([True, False, None]),
                rng.choice([date(2024, 5, 1), None]),
                rng.choice([price] * 40 + [None, math.nan, 1.0, -99_999.0]),
            )
        )
    return rows


def requests() -> list[tuple]:
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    bodies = [json.dumps({"text": text}) for text in texts] + [
        json.dumps({"texts": texts + texts[:2]}, indent=2),
        '{"texts": []}',
        '{"texts": ["a", 1]}',
        '{"texts": ["a", null]}',
        '{"text": 5}',
        '{"text": null}',
        '{"Text": "a"}',
        "{}",
        "null",
        '["great"]',
        '{"text": "cut',
        "{'text': 'a'}",
        '{"text": "a",}',
        "",
        None,
    ]
    calls = [
        (path, body)
        for path in ("/predict", "/predict_batch", "/Predict")
        for body in bodies
    ]
    rows = [(n, None, datetime(2025, 2, 3), *call) for n, call in enumerate(calls)]
    return rows + rows[::3]


def review_files() -> list[tuple]:
    quoted = b'"2","a ""b"", c","caf\xe9 \\"\n"1","N/A","l1\nl2"\n\n"1","","NA"'
    mixed = (
        b'1,"two\nlines",bad lamp\r\n\r\nsentiment,title,text\r\n2,short\r\n1,a,b,\r\n'
        b"NA,, great \r\ntwo,a,b\r\n-1,#1,None\r\n2,x,love it\r\n2,x,love it\r\n"
    )
    return [
        (1, "a.csv", quoted),
        (2, "a.csv", quoted),
        (3, "../_b.gz", mixed),
        (4, "none", b""),
    ]


def house_files() -> list[tuple]:
    header = "id,place,cars,area,air,unused\n"
    lf_csv = header + '1,"Côte,\nEast",2,10,True,NA\n2,,3,-11,FALSE,\n'
    crlf_csv = (header + "+3,Oak,4+,1.5e3,NA,None\n\n").replace("\n", "\r\n")
    return [
        (n, "h.csv", text.encode()) for n, text in enumerate([crlf_csv, lf_csv, header])
    ]


def write_table(path: Path, rows: list[tuple], ddl: str) -> None:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(output_dir: Path, empty: bool = False) -> str:
    data_tables = {
        "reviews": (make_reviews(), REVIEW_SCHEMA),
        "new_reviews": (feed(), schemas.FEED_MESSAGE_SCHEMA),
        "predict_requests": (requests(), schemas.REQUEST_SCHEMA),
        "houses": (make_houses(), HOUSE_SCHEMA),
        "review_files": (review_files(), FILE_SCHEMA),
        "house_files": (house_files(), FILE_SCHEMA),
    }
    terms = [
        (version, term, *TERMS[term])
        for version, *_ in MODEL_VERSIONS
        for term in TERMS
    ]
    reference_tables = {
        "model_versions": (MODEL_VERSIONS, schemas.MODEL_VERSION_SCHEMA),
        "model_terms": (
            terms + [("v1", "smell", 2.0, -1.0)],
            schemas.MODEL_TERM_SCHEMA,
        ),
        "stop_words": ([(word,) for word in STOP_WORDS], "word string"),
    }
    for name, (rows, ddl) in (data_tables | reference_tables).items():
        write_table(
            output_dir / f"{name}.parquet",
            [] if empty and name in data_tables else rows,
            ddl,
        )
    return str(output_dir)
