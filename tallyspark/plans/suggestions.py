"""Products to suggest to a customer, learned from what similar customers buy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import is_filled
from tallyspark.operators.keys import surrogate_key
from tallyspark.plans.models import Models
from tallyspark.session import shared_dir

# Purchases whose customers are scored together in one task.
BLOCK_ROWS = 50_000


def nearest_products(bought: DataFrame, products: DataFrame, neighbours: int) -> DataFrame:
    """Per product (``place``), its ``neighbours`` nearest ones with their share of its buyers."""
    pairs = (bought.join(bought.withColumnRenamed("place", "other"), "customer_id").filter("place < other")
             .groupBy("place", "other").agg(F.count(F.lit(1)).alias("both")))
    both_ways = pairs.select(F.inline(F.array(
        F.struct("place", "other", "both"),
        F.struct(F.col("other").alias("place"), F.col("place").alias("other"), "both"))))
    names = products.select(F.col("place").alias("other"), "by_name")
    nearest = Window.partitionBy("place").orderBy(F.desc("both"), "by_name")
    kept = (both_ways.join(names, "other").withColumn("near", F.row_number().over(nearest))
            .filter(F.col("near") <= neighbours).join(products.select("place", "buyers"), "place"))
    share = (F.col("both") / F.col("buyers")).alias("share")
    return kept.groupBy("place").agg(F.collect_list(F.struct("other", "by_name", share)).alias("nearest"))


def _nth(groups: np.ndarray) -> np.ndarray:
    """The position, from 0, of each element among the equal ones of a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def best_products(bought: pa.Table, nearest: pa.Table, products: int, k: int) -> pa.Table:
    """The ``k`` best products of each customer in ``bought``, of ``products`` in all.

    A customer and a product's place are held as one number, customer * width + place.
    """
    width = products + 1
    customers = pc.unique(bought["customer_id"])
    customer = pc.index_in(bought["customer_id"], value_set=customers).to_numpy().astype(np.int64)
    owned = customer * width + bought["place"].to_numpy()
    sizes = np.bincount(customer)

    # Each purchase adds the shares of its product's nearest ones.
    lists = nearest["nearest"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    other, by_name, share = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
    row = pc.index_in(bought["place"], value_set=nearest["place"])
    known = row.is_valid().to_numpy()
    row = row.drop_null().to_numpy()
    n = lengths[row]
    item = np.repeat((np.cumsum(lengths) - lengths)[row] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    scored, first, group = np.unique(np.repeat(customer[known], n) * width + other[item],
                                     return_index=True, return_inverse=True)
    total = np.bincount(group, weights=share[item], minlength=len(scored))
    # Rounded, so that the order in which shares are added up decides no rank.
    score = np.floor(total / sizes[scored // width] * 1e9 + 0.5) / 1e9
    lacking = ~np.isin(scored, owned)
    scored, score, by_name = scored[lacking], score[lacking], by_name[item][first][lacking]

    # Places go by the number of buyers: the first k that a customer lacks are the most popular ones.
    reach = np.minimum(products, sizes + k)
    popular = np.repeat(np.arange(len(sizes)) * width + 1 - (np.cumsum(reach) - reach), reach) + np.arange(reach.sum())
    popular = popular[~np.isin(popular, owned)]
    popular = popular[_nth(popular // width) < k]
    fill = popular[~np.isin(popular, scored)]

    found = np.concatenate([scored, fill])
    score = np.concatenate([score, np.zeros(len(fill))])
    by_name = np.concatenate([by_name, np.zeros(len(fill), np.int64)])
    place = np.where(np.isin(found, popular), found % width, width)
    order = np.lexsort((by_name, place, -score, found // width))
    rank = _nth(found[order] // width) + 1
    order, rank = order[rank <= k], rank[rank <= k]
    return pa.table({"customer_id": customers.take(pa.array(found[order] // width)), "rank": rank.astype(np.int32),
                     "place": found[order] % width, "score": score[order]})


def customer_product_suggestions(models: Models, first_month: dt.date = dt.date(2025, 10, 1),
                                 k: int = 10, neighbours: int = 50, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` likeliest products that each customer has not bought before ``first_month``.

    A product's score is the share of its buyers among the buyers of each product that the
    customer has, averaged over these.  Each product adds to the scores of its ``neighbours``
    nearest ones; where they are too few, the products with most buyers follow with score 0.
    ``bought_later`` tells whether the customer bought it in the three months from
    ``first_month`` on, which the scores do not know.

    Customers are scored in blocks of about ``block_rows`` purchases.  A block gets the
    neighbours of each of its products once, so no row is shuffled per customer and neighbour.
    """
    lines = models.columns("stg_sales_transactions", "customer_id", "product_id", "order_date")
    start, day, pair = F.lit(first_month), F.col("order_date"), ["customer_id", "product_id"]
    shared_dir(models.spark)
    pairs = (lines.filter(is_filled(F.col("customer_id")) & (day < F.add_months(start, 3))).groupBy(*pair)
             .agg(F.bool_or(day < start).alias("known"), F.bool_or(day >= start).alias("bought_later")).checkpoint())

    buyers = pairs.filter("known").groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    products = surrogate_key(surrogate_key(buyers, [F.desc("buyers"), "product_id"], "place"),
                             ["product_id"], "by_name")
    bought = pairs.filter("known").join(products, "product_id").select("customer_id", "place").checkpoint()

    n_products, blocks = products.count(), bought.count() // block_rows + 1
    bought_in = bought.withColumn("block", F.pmod(F.hash("customer_id"), F.lit(blocks)))
    nearest_in = (bought_in.select(F.col("block").alias("needed_in"), F.col("place").alias("place")).distinct()
                  .join(nearest_products(bought, products, neighbours), "place"))
    ranked = bought_in.groupBy("block").cogroup(nearest_in.groupBy("needed_in")).applyInArrow(
        lambda own, near: best_products(own, near, n_products, k),
        "customer_id string, rank int, place bigint, score double")
    later = pairs.filter("bought_later").select(*pair, "bought_later")
    return ranked.join(products.select("place", "product_id"), "place").join(later, pair, "left").select(
        "customer_id", "rank", "product_id", "score", F.coalesce("bought_later", F.lit(False)).alias("bought_later"))
