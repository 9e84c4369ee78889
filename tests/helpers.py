"""Small helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np

TABLES = ["loan_origination", "monthly_performance", "scorecards"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql: str) -> None:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert bag(got) == bag(expected)


def newton(X, y, iters=200):
    """Intercept and weights that minimise log-loss plus half the squared weights,
    by Newton steps that are halved while they overshoot."""
    Xa = np.column_stack([np.ones(len(X)), X])
    penalty = np.r_[0.0, np.ones(X.shape[1])]

    def loss(beta):
        z = Xa @ beta
        return np.sum(np.logaddexp(0, z) - y * z) + penalty @ beta**2 / 2

    beta = np.zeros(Xa.shape[1])
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-np.clip(Xa @ beta, -700, 700)))
        hessian = (Xa * (mu * (1 - mu))[:, None]).T @ Xa + np.diag(penalty)
        step = np.linalg.lstsq(hessian, Xa.T @ (mu - y) + penalty * beta, rcond=None)[0]
        while loss(beta - step) > loss(beta) + 1e-9 and np.max(np.abs(step)) > 1e-13:
            step = step / 2
        beta = beta - step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta
