"""Tabular pipeline tests and a pure-Python reference implementation. The small CSV is synthetic."""

import csv
import io
from functools import partial

import numpy as np
import pyarrow.parquet as pq
from tests.compare import collect_sorted_rows
from tonewatch.jobs import listings
from tonewatch.models import regressors
from tonewatch.sources.csv_files import NULL_MARKERS


def expected_clean_records(data_dir):
    def parse_float(record, name, length=None):
        return float((record[name] or "nan")[:length])

    def is_anomaly(record):
        columns = ("sale_price", "gr_liv_area", "overall_qual", "year_built")
        price, area, quality, year_built = (
            parse_float(record, name) for name in columns
        )
        year_listed = parse_float(record, "listed_on", 4)
        return (
            price <= 1
            or area <= 0
            or quality < 1
            or quality > 10
            or year_built > year_listed
        )

    records = [
        {
            name: None if value in NULL_MARKERS else value
            for name, value in record.items()
        }
        for content in pq.read_table(f"{data_dir}/house_files.parquet")[
            "file_bytes"
        ].to_pylist()
        for record in csv.DictReader(io.StringIO(content.decode(), newline=""))
    ]
    valid = [record for record in records if not is_anomaly(record)]
    areas = [parse_float(record, "gr_liv_area") for record in valid]
    q1, q3 = np.nanquantile(areas, [0.25, 0.75])
    return [
        r for r, area in zip(valid, areas) if 4 * q1 - 3 * q3 <= area <= 4 * q3 - 3 * q1
    ]


def test_pipeline_handles_invalid_values_duplicates_and_reruns(warehouse, tmp_path):
    (folder := tmp_path / "files").mkdir()
    lines = [
        "id,area,price,town,unused",
        *(f"{n},{n},{2 * n},a," for n in range(10, 30)),
    ]
    lines += ["7,20,40,a,"] * 10 + [
        ",20,40,a,",
        "30,20,ask,b,",
        "31,900,1,a,",
        "32,20,-1,a,",
    ]
    (folder / "0.csv").write_text("\n".join(lines))
    numeric_types = {"area": "double", "price": "double"}
    config = listings.Cleaning("flats", ['"price" < 0'], "area", "town", numeric_types)
    listings.load_table(str(folder), warehouse, config)
    candidates = {
        "ridge": regressors.fit_ridge,
        "flat": partial(regressors.fit_lasso, penalty=99),
    }
    result = listings.load_and_predict(
        str(folder), warehouse, config, "id", "price", candidates
    )

    assert collect_sorted_rows(warehouse.read("flats_anomalies")) == [
        (32, 20, "-1", "a", None)
    ]
    assert collect_sorted_rows(warehouse.read("flats_counts")["town", "total"]) == [
        ("a", 31),
        ("b", 1),
    ]
    ranking = warehouse.read("flats_ranking")["model_name", "test_rows", "model_rank"]
    assert collect_sorted_rows(ranking) == [("flat", 6, 2), ("ridge", 6, 1)]
    assert result.count() == 7
    assert result.filter("price IS NULL").first()[:4] == (30, "unsold", None, "ridge")
