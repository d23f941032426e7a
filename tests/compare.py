"""Compare a Spark DataFrame with DuckDB SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = Counter()
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out[tuple(norm(rec[c]) for c in columns)] += 1
    return out


def assert_same(df, con, sql, columns=None, show=5):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    extra = got - want
    lacking = want - got
    msg = (
        f"rows: spark {sum(got.values())}, reference {sum(want.values())}; "
        f"only in spark {sum(extra.values())}: {list(extra)[:show]}; "
        f"only in reference {sum(lacking.values())}: {list(lacking)[:show]}"
    )
    assert not extra and not lacking, msg
