"""Business rules from the holds policy, as expressions on the source columns.

A null flag, code or timestamp fails a rule; no default value is substituted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, try_divide, when

from holdshelf.functions.dates import calendar_age_days, timestamp_lit, add_days
from holdshelf.policy import HoldsPolicy


def is_false(flag: str) -> Column:
    """Return true if the flag is false, and false if it is true or null."""
    return col(flag).eqNullSafe(False)


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def first_matching_rule(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def is_local() -> Column:
    """Check that the hold is neither type of interlibrary request (IR or ILL)."""
    return is_false("is_ir") & is_false("is_ill")


def is_local_unfrozen() -> Column:
    """Check that the hold is local and not frozen by its patron."""
    return is_local() & is_false("is_frozen")


def has_record_type(*record_types: str) -> Column:
    """Check that the record has one of the given types."""
    return col("record_type_code").isin(*record_types)


def is_active_patron(patron_type: Column, policy: HoldsPolicy) -> Column:
    """Check that holds from this patron type count as active demand."""
    return patron_type.isin(*policy.active_patron_types)


def is_unfilled(policy: HoldsPolicy) -> Column:
    """Check that the hold has waited strictly longer than the policy allows."""
    return col("placed_gmt") < timestamp_lit(policy.days_ago(policy.unfilled_days))


def delay_end_time() -> Column:
    """Return the timestamp at which the patron's requested delay ends."""
    return add_days(col("placed_gmt"), col("delay_days"))


def is_still_delayed(policy: HoldsPolicy) -> Column:
    """Check that the hold has a requested delay that has not ended yet. Never null."""
    has_delay = (col("delay_days") > 0) & col("placed_gmt").isNotNull()
    return is_true(has_delay) & ~is_true(
        delay_end_time() <= timestamp_lit(policy.as_of)
    )


def queue_order() -> list[Column]:
    """Return the FIFO sort keys: placement time with nulls last, then id."""
    return [col("placed_gmt").asc_nulls_last(), col("id").asc()]


def first_in_queue(*extra_columns: str) -> Column:
    """Aggregate a group to its first hold in queue order, as a struct with ``extra_columns``."""
    return F.min(
        struct(
            isnull("placed_gmt").alias("undated"), "placed_gmt", "id", *extra_columns
        )
    )


def is_in_transit(policy: HoldsPolicy) -> Column:
    """Check that the copy is in transit between branches."""
    return col("item_status_code") == policy.in_transit_status


def days_since_update(policy: HoldsPolicy) -> Column:
    """Return the calendar age in days of the record's last update of any kind."""
    return calendar_age_days(col("record_last_updated_gmt"), policy.as_of)


def is_active_copy(policy: HoldsPolicy) -> Column:
    """Check that the copy is unsuppressed, and circulating or within the transit grace period."""
    within_transit_grace = is_in_transit(policy) & (
        days_since_update(policy) < policy.transit_grace_days
    )
    is_circulating = col("item_status_code").isin(*policy.circulating_statuses)
    return is_false("is_suppressed") & (is_circulating | within_transit_grace)


def is_branch_line(policy: HoldsPolicy) -> Column:
    """Check that the order line is for a single location, not the order's total line."""
    return col("location_code") != policy.order_total_location


def is_reportable_material(policy: HoldsPolicy) -> Column:
    """Check that the material type is known and included in the ratio reports. Never null."""
    return col("bcode2").isNotNull() & ~col("bcode2").isin(*policy.excluded_materials)


def ratio_threshold(policy: HoldsPolicy) -> Column:
    """Return the holds-per-copy threshold for the title's material type."""
    overrides = [
        when(col("bcode2") == material, threshold)
        for material, threshold in policy.ratio_thresholds.items()
    ]
    return coalesce(*overrides, lit(policy.default_threshold))


def total_copies(active_copies: str = "count_active_copies") -> Column:
    """Return the sum of active copies and copies on order."""
    return col(active_copies) + coalesce("count_copies_on_order", lit(0))


def holds_per_copy(holds: Column, copies: Column) -> Column:
    """Return the holds-to-copies ratio as a double, or null if there are no copies."""
    return try_divide(holds.cast("double"), copies.cast("double"))


def is_over_threshold(
    policy: HoldsPolicy,
    active_holds: str = "count_active_holds",
    active_copies: str = "count_active_copies",
) -> Column:
    """Check for an active copy and a holds ratio strictly above the threshold. Never null."""
    ratio = holds_per_copy(col(active_holds), total_copies(active_copies))
    return is_true((col(active_copies) > 0) & (ratio > ratio_threshold(policy)))
