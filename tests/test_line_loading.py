"""Raw export lines, made up for the tests: well-formed ones are loaded, the others set aside."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans.line_loading import field_count, load_export_lines
from blotter.schemas import EXPORT_NAMES


def line(*first: str, fields: int = 28) -> str:
    return ",".join([*first, *[""] * (fields - len(first))])


@pytest.mark.parametrize(
    ("text", "fields"),
    [("", 1), ("a", 1), ("a,b", 2), (",,", 3), ('"a,b",c', 2), ('"a""b,",c', 2), ('"",""', 2), ('a,"b,c', 2)],
)
def test_commas_between_quotes_do_not_part_fields(spark, text, fields):
    df = spark.createDataFrame([(text,)], "line string")
    assert df.select(field_count(F.col("line"))).first()[0] == fields


def test_every_data_line_is_loaded_or_set_aside(spark, scratch):
    short, long, empty = line('"7"', '"a, ""b"""', fields=20), line("8", fields=29), ""
    good = line('"9"', "01/02/2015 12:00:00 AM", "", '"0930"', '"07"', '"Seventh, north"')
    texts = {"old": [",".join(EXPORT_NAMES), good, good, short, short], "new": [",".join(EXPORT_NAMES), long, empty, line("x", fields=3)]}
    paths = {}
    for name, lines in texts.items():
        paths[name] = os.path.join(scratch, f"{name}.txt")
        with open(paths[name], "w") as f:
            f.write("\n".join(lines) + "\n")

    malformed = load_export_lines(spark, paths, f"{scratch}/loaded.parquet", f"{scratch}/malformed.parquet")

    assert sorted(map(tuple, malformed.collect()), key=repr) == sorted(
        [("old", 7, 20, short), ("old", 7, 20, short), ("new", 8, 29, long), ("new", None, 1, ""), ("new", None, 3, "x,,")], key=repr
    )
    loaded = spark.read.parquet(f"{scratch}/loaded.parquet")
    rows = loaded.select("source", "dr_no", "date_occ", "time_occ", "area", "area_name", "lat").collect()
    assert [tuple(r) for r in rows] == [("old", 9, None, 930, "07", "Seventh, north", None)] * 2
