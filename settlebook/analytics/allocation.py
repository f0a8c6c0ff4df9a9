"""Match unreferenced bookings one-to-one to the red orders whose variance they best explain.

Matching is greedy: smallest residual first, with ties broken by lowest booking, then lowest order.
Candidate pairs are never enumerated, because a booking's best match is always the nearest amount
below or above its own.

The algorithm runs in rounds. Each round range-partitions a customer's open items by amount into
*tiles* of bounded size, and tasks emit the matches that do not depend on any other tile. Items that
depend on a neighbouring tile are deferred to the next round, which shifts the tile boundaries. A
typical customer fits in one tile and needs one round. Items with the same amount that are
consecutive in the greedy order are run-length encoded as a single *lot*, so even a heavily skewed
amount sends only a few rows to its task.

Some inputs are inherently sequential, e.g. when all booking amounts are just below all order
amounts. The tile size doubles after a round with little progress, so the number of rounds is
logarithmic.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlebook.analytics.bookings import cash_bookings
from settlebook.analytics.mutual_pairs import OUTSIDE, Lot, pair_lots
from settlebook.functions.dates import month_index_from_date, month_index_from_label
from settlebook.functions.money import cents, from_cents
from settlebook.functions.names import customer_code, is_unreferenced
from settlebook.operators.keyed import look_up, union_tables
from settlebook.operators.ordered import with_running_total
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.session import get_shuffle_partitions
from settlebook.sources.scratch import ScratchSpace, materialize
from settlebook.tasks import Batches, map_batches
from settlebook.terms import BATCH_ORDER

log = logging.getLogger(__name__)

TILE_ITEMS = 1 << 18

# An open item is either a booking (keyed by row_seq) or an order (keyed by batch and order_id).
_ITEM_COLUMNS = ["customer_code", "is_order", "month", "cents", "row_seq", *BATCH_ORDER]
_TILE_KEYS = ["customer_code", "tile"]
_LANE_KEYS = [*_TILE_KEYS, "is_order", "month"]
_MATCH_STRUCT = pa.struct(dict.fromkeys(["item", "partner", "size"], pa.int64()))

_LOT_BITS = 16
_AMOUNTS_PER_TILE = 8
_SLOW_PROGRESS_RATIO = 7 / 8


class AllocationRound(NamedTuple):
    """One round's open item count, tile size, task input lots and matched pairs."""

    open_items: int
    tile_items: int
    lots: DataFrame
    pairs: DataFrame


def allocate_bookings(
    red_orders: DataFrame,
    bookings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Match unreferenced bookings to red orders of the same customer.

    The booking must fall in the order's period or the following month and bring the order's
    variance within tolerance. ``tile_items`` affects performance only, not the result.
    """
    rounds = allocation_rounds(red_orders, bookings, rules, tile_items)
    return union_tables(*(round_result.pairs for round_result in rounds))


def allocation_rounds(
    red_orders: DataFrame,
    bookings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    tile_items: int = TILE_ITEMS,
) -> Iterator[AllocationRound]:
    """Yield the result of each round of ``allocate_bookings``."""
    items = _open_items(red_orders, bookings, rules)
    prev_count = None
    for round_index in count():
        with ScratchSpace() as scratch:
            items = scratch.materialize(items, "open-items")
            customer_counts = items.groupBy("customer_code").count()
            open_count, max_count = (
                n or 0
                for n in customer_counts.agg(F.sum("count"), F.max("count")).first()
            )
            if prev_count and not open_count:
                return
            if prev_count and open_count > _SLOW_PROGRESS_RATIO * prev_count:
                tile_items *= 2
            log.info("allocating %d open items in tiles of %d", open_count, tile_items)

            if needs_tiling := max_count > tile_items:
                skewed_customers = customer_counts.where(F.col("count") > tile_items)
                offset = round_index % 2 * tile_items // 2
                tiled = _assign_tiles(
                    items, skewed_customers, tile_items, offset, scratch
                )
            else:
                tiled = items.selectExpr("*", "0L AS tile")
            sorted_items = tiled.orderBy(
                *_TILE_KEYS, "is_order", "row_seq", *BATCH_ORDER
            )
            indexed = materialize(
                sorted_items.withColumn("item", F.monotonically_increasing_id())
            )
        lots = (
            _group_into_lots(indexed).unionByName(_boundary_neighbours(indexed))
            if needs_tiling
            else _group_into_lots(indexed)
        )
        match_results = _match_lots(lots, int(rules.tolerance * 100))
        yield AllocationRound(
            open_count,
            tile_items,
            lots,
            _join_pair_details(match_results.dropna(), indexed),
        )
        if not needs_tiling:
            return
        deferred = match_results.where("partner IS NULL")
        items = indexed.join(deferred, "item", "left_semi").select(*_ITEM_COLUMNS)
        prev_count = open_count


def _open_items(red_orders: DataFrame, bookings: DataFrame, rules: Rules) -> DataFrame:
    booking_items = (
        cash_bookings(bookings)
        .where(is_unreferenced(rules))
        .select(
            customer_code().alias("customer_code"),
            month_index_from_date("booked_date").alias("month"),
            cents("amount").alias("cents"),
            "row_seq",
        )
    )
    order_items = red_orders.select(
        "customer_code",
        month_index_from_label().alias("month"),
        cents("delta").alias("cents"),
        *BATCH_ORDER,
    )
    items = union_tables(booking_items, order_items).dropna(
        subset=["customer_code", "month", "cents"]
    )
    return items.withColumn("is_order", F.col("row_seq").isNull()).select(
        *_ITEM_COLUMNS
    )


def _assign_tiles(
    items: DataFrame,
    crowded: DataFrame,
    tile_items: int,
    offset: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a ``tile`` column that range-partitions the skewed (``crowded``) customers by amount.

    An amount is never split across tiles. Its weight is capped so that even a very frequent amount
    shares its tile with neighbouring amounts.
    """
    amount_keys = ["customer_code", "cents"]
    weight = F.least(
        F.count("*"), F.lit(max(tile_items // _AMOUNTS_PER_TILE, 1))
    ).alias("weight")
    skewed_items = look_up(items, crowded, ["customer_code"], "left_semi")
    weights = scratch.materialize(
        skewed_items.groupBy(*amount_keys).agg(weight), "amounts"
    )
    cumulative = with_running_total(
        weights, ["customer_code"], "cents", "weight", "through"
    )
    tiles = cumulative.selectExpr(
        *amount_keys, f"(through - 1 + {offset}) div {tile_items} AS tile"
    )
    return look_up(items, tiles, amount_keys).fillna({"tile": 0})


def _group_into_lots(indexed: DataFrame) -> DataFrame:
    """Collapse items with the same lane keys, the same amount and consecutive ids into lots."""
    lot_keys = [*_LANE_KEYS, "cents", "block"]
    run_id = F.col("item") - F.row_number().over(
        Window.partitionBy(*lot_keys).orderBy("item")
    )
    return (
        indexed.withColumn("block", F.shiftright("item", _LOT_BITS))
        .withColumn("gaps", run_id)
        .groupBy(*lot_keys, "gaps")
        .agg(F.min("item").alias("item"), F.count("*").alias("size"))
        .select(*_TILE_KEYS, *Lot._fields)
    )


def _boundary_neighbours(indexed: DataFrame) -> DataFrame:
    """Return the nearest amounts below and above each tile, per item type and month."""
    customer_window = Window.partitionBy("customer_code")
    lane_window = Window.partitionBy("customer_code", "is_order", "month").orderBy(
        "tile"
    )
    first_tile = F.coalesce(
        F.lag("tile").over(lane_window), F.min("tile").over(customer_window)
    )
    last_tile = F.coalesce(
        F.lead("tile").over(lane_window), F.max("tile").over(customer_window)
    )
    return (
        indexed.groupBy(*_LANE_KEYS)
        .agg(F.min("cents").alias("low"), F.max("cents").alias("high"))
        .withColumns({"home": F.col("tile"), "first": first_tile, "last": last_tile})
        .withColumn("tile", F.explode(F.sequence("first", "last")))
        .where("tile <> home")
        .selectExpr(
            *_LANE_KEYS,
            "if(tile < home, low, high) AS cents",
            f"{OUTSIDE}L item",
            "1L size",
        )
    )


def _match_lots(lots: DataFrame, reach: int) -> DataFrame:
    """Return one row per matched pair, plus one row with a null partner per deferred item."""
    num_partitions = get_shuffle_partitions(lots.sparkSession)
    tiles = lots.repartition(num_partitions, *_TILE_KEYS).sortWithinPartitions(
        *lots.columns
    )
    match_fn = partial(_pair_tiles, reach=reach)
    match_results = materialize(
        map_batches(tiles, match_fn, "item long, partner long, size long"), "pairs"
    )
    return (
        match_results.repartition(num_partitions, "item")
        .withColumn("step", F.explode(F.expr("sequence(0L, size - 1)")))
        .selectExpr("item + step AS item", "partner + step AS partner")
    )


def _pair_tiles(batches: Batches, reach: int) -> Batches:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    tiles = (
        (Lot(*row[2:]) for row in group)
        for _, group in groupby(rows, lambda row: row[:2])
    )
    match_results = chain.from_iterable(pair_lots(lots, reach) for lots in tiles)
    while chunk := list(islice(match_results, 1 << 14)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _MATCH_STRUCT))


def _join_pair_details(pairs: DataFrame, indexed: DataFrame) -> DataFrame:
    """Join booking and order details to each pair. Within a tile, bookings have the lower ids."""
    booked, owed = F.col("booked"), F.col("owed")
    bookings = indexed.where("NOT is_order").selectExpr(
        "item booking", "row_seq", "cents booked"
    )
    orders = indexed.where("is_order").selectExpr(
        "item AS order", *BATCH_ORDER, "cents owed"
    )
    pair_ids = pairs.selectExpr(
        "least(item, partner) AS booking", "greatest(item, partner) AS order"
    )
    return (
        pair_ids.join(bookings, "booking")
        .join(orders, "order")
        .select(
            "row_seq",
            *BATCH_ORDER,
            from_cents(booked).alias("amount"),
            from_cents(owed).alias("delta"),
            from_cents(owed - booked).alias("residual"),
        )
    )
