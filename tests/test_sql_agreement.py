"""Each query with a SQL statement of its result agrees with DuckDB on the same tables.

The SQL files beside the query code state what each query returns in plain
SQL; DuckDB runs them over the Parquet tables and the results are compared as
multisets, floats to nine significant digits.  Both the small generated
tables and the odd ones (NULL keys, repeated rows and keys) are used.
"""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import quadrat.plans
from quadrat.plans import queries

SQL_DIR = Path(quadrat.plans.__file__).parent / "sql"
TABLES = ("survey_samples", "frame_points", "stereo_lengths", "video_periods", "seabed_points",
          "legacy_samples", "legacy_maxn", "taxa_traits", "taxon_synonyms", "label_scheme",
          "benthic_classes", "region_edges")
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(queries, p.stem))


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else (float(f"{v:.9g}") if v else 0.0)
    if isinstance(v, int):
        return float(f"{float(v):.9g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = data_root / request.param
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield str(folder), con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    df = getattr(queries, name)(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = con.execute((SQL_DIR / f"{name}.sql").read_text())
    want = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
