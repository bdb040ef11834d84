"""Helpers shared by the test suites: test-data location and DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


def make_session():
    from tabulon.session import build_session
    session = build_session("local[8]", "tabulon-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabulon-ckpt-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    return session


TABLES = ("passenger_train", "passenger_test", "air_readings", "traffic_observations")


def duckdb_rows(base_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def assert_rows_match(actual, expected, key_cols, rel=1e-9, abs_tol=1e-9):
    """Compare two lists of dict rows keyed by ``key_cols``, with float tolerance."""
    def index(rows):
        out = {}
        for r in rows:
            k = tuple(_norm(r[c]) for c in key_cols)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out
    a, e = index(actual), index(expected)
    assert set(a) == set(e), (f"key sets differ: only in actual {sorted(set(a) - set(e), key=str)[:5]}, "
                              f"only in expected {sorted(set(e) - set(a), key=str)[:5]}")
    for k, er in e.items():
        ar = a[k]
        for c, ev in er.items():
            av, ev = _norm(ar[c]), _norm(ev)
            if isinstance(ev, float) or isinstance(av, float):
                if av is None or ev is None:
                    assert av is None and ev is None, (k, c, av, ev)
                else:
                    assert math.isclose(float(av), float(ev), rel_tol=rel, abs_tol=abs_tol), (k, c, av, ev)
            elif isinstance(ev, (list, tuple)):
                assert len(av) == len(ev), (k, c)
                for x, y in zip(av, ev):
                    if isinstance(y, float):
                        assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (k, c, av, ev)
                    else:
                        assert x == y, (k, c, av, ev)
            else:
                assert av == ev, (k, c, av, ev)
