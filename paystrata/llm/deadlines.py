"""Exact earliest-deadline-first scheduling of any number of single-slot jobs in pure Spark SQL.

The result matches a greedy schedule in which each job, in priority order, takes the first free slot at or after its
release. The slots occupied by a set of jobs are independent of job order and can be computed from running totals.
Slots are therefore split recursively among 16 priority classes until every group is small, which takes seven rounds
for ten billion jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, aliased_exprs
from paystrata.operators.ranks import with_prefix_sum
from paystrata.sources.scratch import materialize, materialized

GROUP_BITS = 7
PRIORITY_CLASS_BITS = 4
SPAN_SLOTS = 16_384

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def schedule_earliest_deadline_first(jobs: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Assign each job a ``slot`` and return the materialized schedule.

    Each slot goes to the job with the earliest ``deadline`` among those that have reached their ``release`` time.
    ``ties`` are non-null tie-breaker columns for equal deadlines. A slot is idle only if no job is waiting.
    """
    with ExitStack() as stack:
        materialized_jobs = stack.enter_context(materialized(jobs, "jobs"))
        ranked = stack.enter_context(
            materialized(
                with_prefix_sum(materialized_jobs, ["deadline", *ties], "1", "turn"),
                "turns",
            )
        )
        slots, previous_round = _find_busy_slots(ranked), ExitStack()
        for bits in range(
            (ranked.count() - 1).bit_length(), GROUP_BITS, -PRIORITY_CLASS_BITS
        ):
            current_round = stack.enter_context(ExitStack())
            materialized_slots = current_round.enter_context(
                materialized(slots, "slots")
            )
            previous_round.close()
            slots, previous_round = (
                _split_priority_groups(
                    materialized_slots,
                    ranked,
                    bits,
                    max(bits - PRIORITY_CLASS_BITS, GROUP_BITS),
                ),
                current_round,
            )
        return materialize(_assign_slots_in_order(slots, ranked), "timetable")


def _assign_slots_in_order(slots: DataFrame, jobs: DataFrame) -> DataFrame:
    groups = jobs.groupBy(*aliased_exprs(node=f"shiftright(turn, {GROUP_BITS})"))
    queues = groups.agg(
        *aliased_exprs(
            queue=f"sort_array(collect_list(struct(turn, {', '.join(jobs.drop('turn').columns)})))"
        )
    )
    available_slots = slots.groupBy("node").agg(
        *aliased_exprs(offered="collect_list(time)")
    )
    merge_expr = """aggregate(array(array_min(filter(state.free, free -> free >= job.release))), state, (was, slot) ->
        named_struct('free', array_remove(was.free, slot), 'taken', array_append(was.taken, slot)))"""
    initial_state = (
        "named_struct('free', offered, 'taken', cast(array() AS array<bigint>))"
    )
    assigned_slots_expr = f"aggregate(queue, {initial_state}, (state, job) -> {merge_expr}, state -> state.taken)"
    scheduled = queues.join(available_slots, "node").selectExpr(
        f"inline_outer(arrays_zip(queue, {assigned_slots_expr})) AS (job, slot)"
    )
    return scheduled.select("job.*", "slot").drop("turn")


def _find_busy_slots(jobs: DataFrame) -> DataFrame:
    """Return the ``time`` of every occupied slot, all assigned to the root group (``node`` 0)."""
    arrivals = jobs.selectExpr("0L AS node", "release AS time")
    # The cumulative idle slot count is the running maximum of time minus the number of jobs released earlier.
    totals = _compute_running_totals(arrivals, ["1"], "time + change_0", -1)
    n_idle_expr = "greatest(level_0, record_0)"
    return totals.selectExpr(
        "node",
        f"explode(sequence(total_0 - change_0 + {n_idle_expr}, total_0 - 1 + {n_idle_expr})) AS time",
    )


def _split_priority_groups(
    slots: DataFrame, jobs: DataFrame, bits: int, remaining_bits: int
) -> DataFrame:
    """Split each group of ``2 ** bits`` ranked jobs into priority classes and distribute its slots among them.

    A slot goes to the highest-priority class with a waiting job. The index of that class equals the number of class
    prefixes (the top class, the top two, and so on) that would leave the slot idle.
    """
    n_classes = 1 << bits - remaining_bits
    priority_expr = f"shiftright(turn, {remaining_bits}) % {n_classes} AS urgency"
    arrivals = jobs.selectExpr(
        f"shiftright(turn, {bits}) AS node", "2 * release AS time", priority_expr
    )
    changes = [
        f"coalesce(-int(urgency <= {last_class}), 1)"
        for last_class in range(n_classes - 1)
    ]
    totals = _compute_running_totals(
        arrivals.union(slots.selectExpr("node", "2 * time + 1", "NULL")),
        changes,
        "0",
        1,
    )
    n_idle_expr = " + ".join(
        f"int(level_{i} > record_{i})" for i in range(len(changes))
    )
    return totals.filter("time % 2 = 1").selectExpr(
        f"{n_classes} * node + {n_idle_expr} AS node", "time DIV 2 AS time"
    )


def _compute_running_totals(
    events: DataFrame, changes: Sequence[str], base: str, sign: int
) -> DataFrame:
    """Compute running totals per ``node``, ordered by ``time``.

    Each expression in ``changes`` produces four columns suffixed with its index: ``change`` (its sum at that time),
    ``total`` (the running sum), ``level`` (``base + sign * total``) and ``record`` (the maximum of 0 and all earlier
    levels).

    Each task sorts a single time span and receives only aggregates of the earlier spans.
    """

    def expand_templates(**templates: str) -> dict[str, str]:
        return {
            f"{name}_{i}": templates[name].replace("#", str(i))
            for name in templates
            for i in range(len(changes))
        }

    sums = {f"change_{i}": f"sum({change})" for i, change in enumerate(changes)}
    changes_by_time = with_exprs(
        events.groupBy("node", "time").agg(*aliased_exprs(**sums)),
        span=f"time DIV {SPAN_SLOTS}",
    )
    within_span = "PARTITION BY node, span ORDER BY time"
    across_spans = "PARTITION BY node ORDER BY span"
    local_totals = with_exprs(
        changes_by_time, **expand_templates(total=f"sum(change_#) OVER ({within_span})")
    )
    local_totals = with_exprs(
        local_totals, **expand_templates(level=f"{base} + {sign} * total_#")
    )
    spans = local_totals.groupBy("node", "span").agg(
        *aliased_exprs(**expand_templates(net="sum(change_#)", peak="max(level_#)"))
    )
    spans = with_exprs(
        spans, **expand_templates(before=f"sum(net_#) OVER ({across_spans}) - net_#")
    )
    spans = with_exprs(
        spans,
        **expand_templates(
            carried=f"max(peak_# + {sign} * before_#) OVER ({across_spans} {_PRECEDING_ROWS_FRAME})"
        ),
    )
    local_totals = with_exprs(
        local_totals,
        **expand_templates(
            record=f"max(level_#) OVER ({within_span} {_PRECEDING_ROWS_FRAME})"
        ),
    )
    global_exprs = expand_templates(
        total="total_# + before_#",
        level=f"level_# + {sign} * before_#",
        record=f"greatest(record_# + {sign} * before_#, carried_#, 0)",
    )
    return with_exprs(local_totals.join(spans, ["node", "span"]), **global_exprs)
