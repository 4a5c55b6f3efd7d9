"""Product pairs bought by the same customers (market-basket co-occurrence).

Counting pairs by joining each customer's products with themselves would emit
every pair inside each customer's basket as rows.  Instead each task builds the
customer x product incidence matrix X of its customers and adds up X^T X, the
pair-count matrix, with numpy; it emits only the non-zero upper-triangle
cells, at most P (P - 1) / 2 rows per task for its P distinct products, and
the partial counts are summed by a normal aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.context import checkpoint_root

PAIR_SCHEMA = "product_a string, product_b string, customers long"
CUSTOMERS_PER_BLOCK = 2048


class _PairCounter:
    def __init__(self) -> None:
        self.index: dict[str, int] = {}
        self.counts = np.zeros((0, 0), dtype=np.int64)

    def _grow(self, size: int) -> None:
        if size > self.counts.shape[0]:
            grown = np.zeros((size, size), dtype=np.int64)
            n = self.counts.shape[0]
            grown[:n, :n] = self.counts
            self.counts = grown

    def add(self, chunk: pd.DataFrame) -> None:
        if chunk.empty:
            return
        for name in pd.unique(chunk["product"]):
            if name not in self.index:
                self.index[name] = len(self.index)
        self._grow(len(self.index))
        products = chunk["product"].map(self.index).to_numpy()
        customers, _ = pd.factorize(chunk["customer_id"], sort=False)
        for lo in range(0, customers.max() + 1, CUSTOMERS_PER_BLOCK):
            mask = (customers >= lo) & (customers < lo + CUSTOMERS_PER_BLOCK)
            x = np.zeros((CUSTOMERS_PER_BLOCK, len(self.index)), dtype=np.float32)
            x[customers[mask] - lo, products[mask]] = 1.0
            self.counts[: x.shape[1], : x.shape[1]] += (x.T @ x).astype(np.int64)

    def pairs(self) -> pd.DataFrame:
        names = np.array(sorted(self.index, key=self.index.get), dtype=object)
        a, b = np.nonzero(np.triu(self.counts, k=1))
        first, second = names[a], names[b]
        swap = first > second
        product_a = np.where(swap, second, first)
        product_b = np.where(swap, first, second)
        return pd.DataFrame({"product_a": product_a, "product_b": product_b,
                             "customers": self.counts[a, b].astype(np.int64)})


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by customer; a customer's rows may span two batches."""
    counter = _PairCounter()
    carry = pd.DataFrame(columns=["customer_id", "product"])
    for batch in batches:
        rows = pd.concat([carry, batch], ignore_index=True) if len(carry) else batch
        if rows.empty:
            continue
        last = rows["customer_id"].iloc[-1]
        done = rows["customer_id"] != last
        counter.add(rows[done])
        carry = rows[~done]
    counter.add(carry)
    yield counter.pairs()


def shared_customers(baskets: DataFrame) -> DataFrame:
    """Distinct customers for each pair of products (product_a < product_b) over distinct (customer_id, product) rows."""
    sorted_baskets = baskets.repartition("customer_id").sortWithinPartitions("customer_id")
    return (sorted_baskets.mapInPandas(_count_pairs, PAIR_SCHEMA)
            .groupBy("product_a", "product_b").agg(F.sum("customers").alias("customers")))


def product_pair_customers(silver: DataFrame, k: int = 100, probe: int = 40) -> DataFrame:
    """The k product pairs (product_a < product_b) bought by the most distinct customers.

    A pair has at most as many customers as either product.  The pairs among
    the ``probe`` most bought products give a bound that k pairs reach; products
    with fewer customers can't be in the result and are not paired.
    """
    checkpoint_root(silver.sparkSession)
    baskets = (silver.filter(F.col("customer_id").isNotNull() & F.col("product").isNotNull())
               .select("customer_id", "product").distinct().checkpoint())
    buyers = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    most_bought = buyers.orderBy(F.desc("buyers"), "product").limit(probe).select("product")
    best = shared_customers(baskets.join(most_bought, "product", "left_semi")).orderBy(F.desc("customers")).limit(k)
    reached, bound = best.agg(F.count(F.lit(1)), F.min("customers")).first()
    wanted = buyers.where(F.col("buyers") >= (bound if reached == k else 1)).select("product")
    return (shared_customers(baskets.join(wanted, "product", "left_semi"))
            .orderBy(F.col("customers").desc(), "product_a", "product_b")
            .limit(k))
