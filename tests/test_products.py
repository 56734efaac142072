"""Returns, product names and recommendations against plain Python on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from math import sqrt

import pytest
from pyspark.sql import functions as F
from retailseg.operators import cleaning as C
from retailseg.operators import returns as RT
from retailseg.operators.returns import settle_returns


def settled(lines):
    """One return after another, each taking from the last purchases that have units left."""
    bought = sorted([d, no, price, q, who, (code or "").strip().upper(), 0] for no, code, q, d, price, who in lines if who and q > 0 and no[0] != "C")
    for d, code, q, who in sorted((d, code.strip().upper(), -q, who) for no, code, q, d, _, who in lines if code and who and no[0] == "C" and q < 0):
        for purchase in reversed(bought):
            if code and purchase[4:6] == [who, code] and purchase[0] <= d:
                taken = min(q, purchase[3] - purchase[6])
                purchase[6] += taken
                q -= taken
    return Counter((who, no, d, code, q, taken, (q - taken) * price) for d, no, price, q, who, code, taken in bought)


def test_returns_take_from_the_latest_purchases(spark):
    rng = random.Random(5)
    start = datetime(2023, 1, 1)
    lines = []
    for _ in range(600):
        back = rng.random() < 0.4
        when = start + timedelta(hours=12 * rng.randrange(12))
        number = f"{'C' if back else ''}{rng.randrange(5)}"
        who, code = rng.choice([1, 2, 3, None]), rng.choice(["a", " A ", "b", "", None])
        lines.append((number, code, rng.randint(1, 9) * (-1 if back else 1), when, rng.randint(1, 3), who))
    schema = "InvoiceNo string, StockCode string, Quantity decimal(18,4), InvoiceDate timestamp_ntz, UnitPrice decimal(18,4), CustomerID long"
    typed = spark.createDataFrame([(n, c, Decimal(q), d, Decimal(p), w) for n, c, q, d, p, w in lines], schema)
    found = settle_returns(typed.repartition(3)).collect()
    got = Counter((r.CustomerID, r.InvoiceNo, r.InvoiceDate, r.StockCode or "", r.Quantity, r.returned, r.NetTotal) for r in found)
    assert got == settled(lines)
    assert settle_returns(typed.where("false")).count() == 0
    assert typed.where(C.valid_condition()).count() == len(found)


def test_only_products_given_back_are_piled_up(spark, monkeypatch):
    piled = []
    monkeypatch.setattr(RT, "materialize", lambda df: piled.extend(df.collect()) or df)
    day = datetime(2023, 1, 1)
    lines = [("1", "A", 5, day, 1, 1), ("2", "B", 5, day, 1, 1), ("3", "A", 5, day, 1, 2), ("C4", "A", -2, day + timedelta(1), 1, 1), ("C5", "", -2, day, 1, 1)]
    schema = "InvoiceNo string, StockCode string, Quantity int, InvoiceDate timestamp_ntz, UnitPrice int, CustomerID long"
    typed = spark.createDataFrame(lines, schema).withColumns({c: F.col(c).cast("decimal(18,4)") for c in ("Quantity", "UnitPrice")})
    assert {(r.InvoiceNo, int(r.returned)) for r in settle_returns(typed).collect()} == {("1", 2), ("2", 0), ("3", 0)}
    assert {r.InvoiceNo for r in piled} == {"1", "C4"}
