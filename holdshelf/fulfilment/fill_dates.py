"""Estimate the fill date of each waiting patron's hold.

Each copy fills one hold per loan cycle, across all competing title, volume and copy holds.

1. Shelved copies are allocated to holds according to the pull list.
2. Each queue assigns its remaining holds round-robin to its copies, in order of availability,
   and to its title's on-order copies once those are expected to have arrived.
3. Each lender (a copy or a title's order) fills its holds from all queues in placement order.

Expired holds are not scheduled. Delayed holds are queued behind the others.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nvl2,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    try_element_at,
    try_mod,
    when,
)

from holdshelf.fulfilment.pull_list import find_eligible_copies
from holdshelf.functions.arithmetic import floor_div, ceil_div, coalesce_zero
from holdshelf.functions.rules import (
    first_matching_rule,
    is_local_unfrozen,
    is_still_delayed,
    is_true,
    delay_end_time,
    queue_order,
)
from holdshelf.operators.grouping import (
    SkewStats,
    apply_per_group,
    compute_skew_stats,
    estimate_task_count,
    with_aggregate,
)
from holdshelf.operators.joins import lookup
from holdshelf.operators.matching import match_in_order
from holdshelf.operators.ranking import rank_in_groups, materialize_ranks
from holdshelf.operators.stretches import RankBucketLayout
from holdshelf.plans.baseline import of_active_patrons
from holdshelf.plans.records import get_baseline_records
from holdshelf.plans.supply import active_copies, with_ordered_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import COPY, HOLDABLE_TYPES
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize, materialize_with_metrics

# Sentinel day offset beyond the maximum supported date.
_NEVER_DAY = 10**7
# Maximum number of copies in a queue's array column. Any further copies are resolved by a join.
LISTED_COPIES = 1_000

_SLOT_KEYS = ["record_id", "slot"]
_COPY_COLUMNS = ["item_record_id", "basis", "free_day"]
_LENDER_KEYS = ["lender", "basis"]


@dataclass(frozen=True)
class LoanTimes:
    """Loan, transfer and order durations, in days."""

    # Time from one patron's pickup to the next patron's.
    cycle_days: int = 28
    # Transit time from a shelf to the pickup branch.
    transfer_days: int = 2
    # Order lead time to use when there are no received orders to estimate it from.
    fallback_order_days: int = 30

    def __post_init__(self) -> None:
        if not 0 <= self.transfer_days < self.cycle_days:
            raise ValueError(
                "A transfer must take from 0 days to less than a loan cycle"
            )


DEFAULT_LOAN_TIMES = LoanTimes()


def median_order_lead_days(tables: SourceTables) -> int | None:
    """Return the median number of days from order creation to first receipt."""
    first_receipts = tables.receipts.groupBy(col("order_record_id").alias("id")).agg(
        F.min("received_date_gmt").cast("date").alias("received")
    )
    lead_days = datediff("received", col("creation_date_gmt").cast("date"))
    min_id, max_id = tables.receipts.agg(
        F.min("order_record_id"), F.max("order_record_id")
    ).first()
    records = tables.metadata.filter(col("id").between(lit(min_id), lit(max_id)))
    orders = first_receipts.join(records.select("id", "creation_date_gmt"), "id")
    return (
        orders.filter(lead_days >= 0).agg(percentile_approx(lead_days, 0.5)).first()[0]
    )


def _days_until(timestamp: Column, policy: HoldsPolicy) -> Column:
    return datediff(timestamp.cast("date"), lit(policy.as_of.date()))


def _copy_states(
    tables: SourceTables, policy: HoldsPolicy, times: LoanTimes
) -> DataFrame:
    """Return each active copy's ``basis`` and the ``free_day`` it can reach a pickup branch.

    A copy on loan is expected back on its due date. One that is overdue or otherwise unavailable
    is expected after half a cycle. A source without a loans table is treated as having no loans.
    """
    copies = active_copies(tables, policy)
    if tables.has("checkout"):
        due_day = _days_until(col("due_date_gmt"), policy)
        loans = tables.loans.select(
            "item_record_id", greatest(due_day, lit(-1)).alias("due")
        )
        copies = copies.join(loans, "item_record_id", "left")
    else:
        copies = copies.withColumn("due", lit(None).cast("int"))
    is_shelved = isnull("due") & (col("item_status_code") == policy.on_shelf_status)
    free_day = (
        when(is_shelved, times.transfer_days)
        .when(col("due") >= 0, col("due") + times.transfer_days)
        .otherwise(times.cycle_days // 2)
    )
    basis = first_matching_rule(
        on_shelf=is_shelved, on_loan=isnotnull("due"), away=lit(True)
    )
    return copies.select(
        "item_record_id", basis.alias("basis"), free_day.alias("free_day")
    )


def _assign_copy_slots(
    stock: DataFrame,
    queue_stats: SkewStats,
    queues: DataFrame,
    pull_list: DataFrame,
    times: LoanTimes,
) -> DataFrame:
    """Assign each queue's copies a ``slot``, ranked by availability after the pull list is filled.

    A copy is dropped from a queue if other queues keep it busy for longer than that queue needs.
    """
    turns = ceil_div(col("holds"), col("suitable")).alias("turns")
    pending_queues = queues.filter(col("holds") > 0).select("record_id", "holds", turns)
    new_loans = pull_list.select(
        "item_record_id", lit(times.cycle_days).alias("lent_days")
    )
    usable_copies = (
        lookup(stock, pending_queues, "record_id")
        .transform(with_aggregate, "item_record_id", "load", F.sum("turns"), stock)
        .join(new_loans, "item_record_id", "left")
        .withColumn("free_day", col("free_day") + coalesce_zero("lent_days"))
        .transform(
            with_aggregate, "record_id", "least_load", F.min("load"), queue_stats
        )
        .filter(col("load") <= col("least_load") + col("turns"))
        .select("record_id", "holds", *_COPY_COLUMNS)
    )
    return materialize_ranks(
        usable_copies,
        ["record_id"],
        ["free_day", "item_record_id"],
        "slot",
        queue_stats,
    )


def _plan_allocations(
    queues: DataFrame,
    slots: DataFrame,
    layout: RankBucketLayout,
    times: LoanTimes,
    lead_days: int,
) -> DataFrame:
    """Build the allocation plan for each rank bucket of a queue, including its ``listed`` copies.

    A queue has ``owned`` copies, which fill ``sooner`` holds before its on-order copies arrive.
    """
    days_before_arrival = greatest(lead_days - col("free_day"), lit(0))
    capacities = slots.groupBy("record_id").agg(
        count("*").alias("owned"),
        F.sum(ceil_div(days_before_arrival, times.cycle_days)).alias("sooner"),
    )
    copy_arrays = (
        layout.spread(slots.filter(col("slot") <= least("holds", lit(LISTED_COPIES))))
        .groupBy("record_id")
        .agg(sort_array(collect_list(struct("slot", *_COPY_COLUMNS))).alias("listed"))
    )
    buckets = layout.repeat(queues, "count").drop("count", "holds", "suitable")
    allocation_plans = (
        layout.spread(buckets.join(capacities, "record_id", "left"))
        .join(copy_arrays, "record_id", "left")
        .withColumns({name: coalesce_zero(name) for name in ("owned", "sooner")})
    )
    return layout.materialize(allocation_plans, "deals")


def allocate_holds(
    holds: DataFrame,
    slots: DataFrame,
    pull_list: DataFrame,
    times: LoanTimes,
    lead_days: int,
) -> DataFrame:
    """Assign each hold a ``lender``: a copy from ``pull_list`` or ``slots``, or its title's order.

    ``holds`` must include each queue's allocation plan: the number of leading holds ``pulled``, its
    copies, and its title's copies ``on_order``. These columns are replaced by the lender's
    ``basis``, ``free_day`` and number of ``copies``. A ``no_copy`` queue uses its own id as the
    lender, with a null ``free_day``.
    """
    position, owned, on_order, early_fills = map(
        col, ("queue_position", "owned", "on_order", "sooner")
    )
    offset = position - col("pulled") - 1
    round_offset = try_mod(offset - early_fills, owned + on_order)
    owned_turn = when(offset < early_fills, offset).when(
        round_offset >= on_order, early_fills + round_offset - on_order
    )
    # Negative slots are reserved for the pull list.
    slot = when(offset < 0, -position).otherwise(try_mod(owned_turn, owned) + 1)
    pull_list_literals = map(lit, ("pull_list", times.transfer_days))
    join_slots = slots.filter(col("slot").between(LISTED_COPIES + 1, col("holds")))
    join_slots = join_slots.select(*_SLOT_KEYS, *_COPY_COLUMNS).union(
        pull_list.select("record_id", -position, "item_record_id", *pull_list_literals)
    )
    holds = holds.withColumn("slot", slot)
    needs_join = is_true(~col("slot").between(1, LISTED_COPIES))
    copy = try_element_at("listed", col("slot").try_cast("int"))
    via_array = holds.filter(~needs_join).withColumns(
        {name: copy[name] for name in _COPY_COLUMNS}
    )
    via_join = lookup(holds.filter(needs_join).drop("listed"), join_slots, _SLOT_KEYS)

    is_on_order = on_order > 0
    order_lender = when(is_on_order, col("bib_record_id"))
    lender_columns = {
        "lender": coalesce("item_record_id", order_lender, "record_id"),
        "basis": coalesce("basis", when(is_on_order, "on_order"), lit("no_copy")),
        "free_day": coalesce("free_day", when(is_on_order, lead_days)),
        "copies": nvl2("item_record_id", lit(1), greatest(on_order, lit(1))),
    }
    columns_to_drop = [
        "bib_record_id",
        "pulled",
        "on_order",
        "owned",
        "sooner",
        "slot",
        "item_record_id",
    ]
    return (
        via_array.drop("listed")
        .unionByName(via_join)
        .withColumns(lender_columns)
        .drop(*columns_to_drop)
    )


def _may_have_lender_skew(queues: DataFrame, slots: DataFrame) -> bool:
    """Check whether a lender could get too many holds for one task, without allocating them.

    Allocation is round-robin, so a queue's nth copy gets at most 1/n of its holds. An order, or a
    queue without copies, may get all of them.
    """
    holds, slot = col("holds"), col("slot")
    copy_bounds = slots.filter(slot <= holds).select(
        "item_record_id", ceil_div(holds, slot)
    )
    other_lenders = queues.filter((col("on_order") > 0) | isnull("suitable"))
    upper_bounds = copy_bounds.union(
        other_lenders.select(coalesce("bib_record_id", "record_id"), holds)
    )
    return (
        compute_skew_stats(
            upper_bounds.toDF("lender", "holds"), ["lender"], holds
        ).is_crowded
        is not None
    )


def _turns_by_hold(dealt: DataFrame) -> DataFrame:
    """Add each hold's zero-based ``turn`` for its lender, counting idle turns."""
    window = Window.partitionBy(*_LENDER_KEYS).orderBy("first_cycle", *queue_order())
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idle_turns = F.max(col("first_cycle") * col("copies") - col("ahead")).over(window)
    ranked = dealt.withColumn("ahead", row_number().over(window) - 1)
    return ranked.select(*dealt.columns, (col("ahead") + idle_turns).alias("turn"))


def _turns_by_group(dealt: DataFrame) -> DataFrame:
    """Add ``turn`` for skewed lenders. The date range bounds the number of groups per lender."""
    dealt = materialize(dealt, "busy-lenders")
    group_keys = [*_LENDER_KEYS, "first_cycle"]
    window = Window.partitionBy(*_LENDER_KEYS).orderBy("first_cycle")
    idle_turns = F.max(col("first_cycle") * col("copies") - col("ahead")).over(window)
    offsets = (
        dealt.groupBy(*group_keys, "copies")
        .count()
        .withColumn("ahead", F.sum("count").over(window) - col("count"))
        .select(*group_keys, (col("ahead") + idle_turns).alias("start"))
    )
    ranked = lookup(
        rank_in_groups(dealt, group_keys, queue_order(), "place"), offsets, group_keys
    )
    return ranked.select(
        *dealt.columns, (col("start") + col("place") - 1).alias("turn")
    )


def schedule_turns(
    dealt: DataFrame, times: LoanTimes, lender_stats: SkewStats | None = None
) -> DataFrame:
    """Add each hold's fill ``day``: the start of a cycle in which its lender has a copy available.

    Holds are grouped by their first eligible cycle. A group starts in that cycle or when the
    preceding groups finish, whichever is later. ``lender_stats`` is computed if not provided.
    """
    delay_days = greatest(col("wanted_day") - col("free_day"), lit(0))
    dealt = dealt.withColumn("first_cycle", ceil_div(delay_days, times.cycle_days))
    turns = apply_per_group(
        dealt, _LENDER_KEYS, _turns_by_hold, _turns_by_group, lender_stats
    )
    cycle = floor_div(col("turn"), col("copies"))
    return turns.withColumn("day", col("free_day") + cycle * times.cycle_days)


def _match_pull_list_copies(
    holds: DataFrame,
    stock: DataFrame,
    stock_counts: DataFrame,
    layout: RankBucketLayout,
) -> DataFrame:
    """Return the copy matched to each ``queue_position`` on the pull list.

    Only a queue's first ``front`` holds are eligible: those not delayed, up to its number of
    shelved copies.
    """
    lengths = stock_counts.select("record_id", "front")
    candidates = layout.join(
        holds, layout.materialize(layout.repeat(lengths, "front"), "reach")
    )
    # Holds that are not delayed sort first, so their queue position is also their turn.
    turn = col("queue_position")
    requests = candidates.filter(turn <= col("front")).select(
        "id", "placed_gmt", col("record_id").alias("queue"), turn.alias("turn")
    )
    shelved = stock.filter(col("basis") == "on_shelf").select(
        "record_id", "item_record_id"
    )
    options = shelved.toDF("queue", "item")
    sort_keys = ["placed_gmt", "id"]
    matches = match_in_order(
        requests, options, sort_keys, lengths=lengths.toDF("queue", "length")
    )
    return materialize(
        matches.toDF("record_id", "queue_position", "item_record_id"), "pulled"
    )


def _estimate_fill_days(
    holds: DataFrame,
    queues: DataFrame,
    layout: RankBucketLayout,
    tables: SourceTables,
    policy: HoldsPolicy,
    times: LoanTimes,
) -> DataFrame:
    """Return the holds in ``queues`` with their ``item_record_id``, ``basis`` and fill ``day``.

    Copies are bucketed to match ``holds``, so the holds are only shuffled to group them by lender.
    """
    copies = _copy_states(tables, policy, times)
    stock = materialize(find_eligible_copies(tables, copies, queues), "stock")
    pull_limit = least(count_if(col("basis") == "on_shelf"), F.max("wanted_now"))
    stock_counts = (
        stock.unionByName(
            queues.select("record_id", "wanted_now"), allowMissingColumns=True
        )
        .groupBy("record_id")
        .agg(count("item_record_id").alias("suitable"), pull_limit.alias("front"))
        .filter(col("suitable") > 0)
    )
    stock_counts = materialize(stock_counts, "stock-sizes")
    pull_list = _match_pull_list_copies(holds, stock, stock_counts, layout)

    on_order = when(col("record_type_code") != COPY, col("count_copies_on_order"))
    pull_counts = pull_list.groupBy("record_id").agg(count("*").alias("pulled"))
    queues = with_ordered_copies(queues, tables, policy).join(
        pull_counts, "record_id", "left"
    )
    queues = queues.join(stock_counts, "record_id", "left").select(
        "record_id",
        "record_type_code",
        when(on_order > 0, col("bib_record_id")).alias("bib_record_id"),
        "count",
        "suitable",
        coalesce_zero("pulled"),
        (col("count") - coalesce_zero("pulled")).alias("holds"),
        greatest(on_order, lit(0)).alias("on_order"),
    )
    lead_days = median_order_lead_days(tables)
    lead_days = times.fallback_order_days if lead_days is None else lead_days
    queues, hold_count = materialize_with_metrics(queues, "unpulled", F.sum("count"))
    queue_stats = compute_skew_stats(stock_counts, ["record_id"], col("suitable"))
    slots = _assign_copy_slots(stock, queue_stats, queues, pull_list, times)
    allocation_plans = _plan_allocations(queues, slots, layout, times, lead_days)
    allocated = allocate_holds(
        layout.join(holds, allocation_plans), slots, pull_list, times, lead_days
    )
    copy_id = when(~col("basis").isin("on_order", "no_copy"), col("lender"))
    lender_stats = (
        None if _may_have_lender_skew(queues, slots) else SkewStats(hold_count or 0)
    )
    return schedule_turns(allocated, times, lender_stats).withColumn(
        "item_record_id", copy_id
    )


def estimate_fill_dates(
    tables: SourceTables, policy: HoldsPolicy, times: LoanTimes = DEFAULT_LOAN_TIMES
) -> DataFrame:
    """Estimate the fill date of each active hold on a title, volume or copy.

    ``basis`` is ``pull_list`` if a shelved copy fills the hold immediately. Otherwise it is the
    current status of the allocated copy (``item_record_id``): ``on_shelf``, ``on_loan``, ``away``
    or ``on_order``. The date is null for ``no_copy`` and ``expired`` holds or if it is out of
    range, and never precedes the end of the hold's delay. ``expires_first`` flags holds that
    expire before they are filled.
    """
    wanted_day = coalesce(_days_until(delay_end_time(), policy), lit(_NEVER_DAY))
    local_holds = tables.holds.filter(is_local_unfrozen() & isnotnull("record_id"))
    holds = of_active_patrons(local_holds, tables, policy).select(
        "id",
        "patron_record_id",
        "record_id",
        "placed_gmt",
        when(is_still_delayed(policy), wanted_day).otherwise(0).alias("wanted_day"),
        _days_until(col("expires_gmt"), policy).alias("last_day"),
    )
    has_expired = is_true(col("last_day") < 0)
    sort_keys = [has_expired, "wanted_day", *queue_order()]
    queue_stats = compute_skew_stats(local_holds, ["record_id"])
    layout = RankBucketLayout(
        "record_id",
        "queue_position",
        estimate_task_count(local_holds.sparkSession, queue_stats.size),
    )
    holds = materialize_ranks(
        holds, ["record_id"], sort_keys, "queue_position", queue_stats, layout.cut
    )
    # Resolve records per queue to avoid a shuffle of the holds.
    queues = holds.groupBy("record_id").agg(
        count_if(~has_expired).alias("count"),
        count_if(~has_expired & (col("wanted_day") == 0)).alias("wanted_now"),
    )
    queues = materialize(
        get_baseline_records(tables, HOLDABLE_TYPES, among=queues), "queues"
    )
    estimates = _estimate_fill_days(
        holds.filter(~has_expired), queues, layout, tables, policy, times
    )
    expired = lookup(
        holds.filter(has_expired).drop("queue_position"), queues, "record_id"
    )

    today, day = policy.as_of.date(), col("day")
    fill_date = when(
        day <= (today.max - today).days, date_add(lit(today), day.cast("int"))
    )
    return estimates.unionByName(expired, allowMissingColumns=True).select(
        "id",
        "patron_record_id",
        "record_id",
        "record_type_code",
        "queue_position",
        "item_record_id",
        coalesce("basis", lit("expired")).alias("basis"),
        fill_date.alias("estimated_fill_date"),
        (isnotnull("last_day") & ~is_true(day <= col("last_day"))).alias(
            "expires_first"
        ),
    )


def hold_fill_date_estimate(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the date on which each waiting patron's hold will be filled."""
    return estimate_fill_dates(SourceTables.of(spark, source), policy)
