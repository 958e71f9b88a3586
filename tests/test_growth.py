"""Steps whose memory, reads or time must not grow faster than the rows. All rows are made up."""

import sys
from datetime import date

from mini_ledger import mini_ledger

from ledgerlens.operators import offsetting, postings, settlement
from ledgerlens.sources.storage import materialize


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_postings_keep_no_table_of_all_rows_of_a_task(spark, monkeypatch):
    plans, written = [], postings.materialize
    monkeypatch.setattr(postings, "materialize", lambda df, name: plans.append(_plan(df)) or written(df, name))
    moves = [(2, "2024-01-01", "5"), (2, "2024-01-01", "5"), (7, "2024-01-01", "5")]
    rows = postings.rebuild_postings(mini_ledger(spark, moves=moves)).collect()
    assert sorted((r.debit_account, r.credit_account or 0) for r in rows) == [(2, 0), (2, 7)]
    assert plans and "Aggregate" not in plans[0]


def test_used_up_movements_are_not_tried_again():
    def steps(companies):
        rows = [(10, date(2024, 1, 1 + day), company, company % 2, 1) for day in range(12) for company in range(companies)]
        lines = 0

        def trace(frame, event, _):
            nonlocal lines
            lines += event == "line"
            return trace

        sys.settrace(trace)
        try:
            pairs = list(offsetting._matches(10, iter(rows), 5))
        finally:
            sys.settrace(None)
        assert len(pairs) == 6 * companies
        return lines

    assert steps(80) < 3 * steps(40)


def test_open_items_are_read_no_more_often_for_larger_sets(spark, monkeypatch):
    stored, written = [], settlement.materialize
    monkeypatch.setattr(settlement, "materialize", lambda df, name: stored.append(name) or written(df, name))
    moves = [(2, "2024-01-01", "1"), (2, "2024-01-02", "2"), (2, "2024-01-03", "4"), (2, "2024-01-04", "8"), (2, "2024-03-05", "-15")]
    rows = settlement.settled_item_sets(mini_ledger(spark, moves=moves), spark.createDataFrame([], "type_id int, activity string"), 90, 4).collect()
    assert sorted(r.item for r in rows) == [1, 2, 4, 8] and len({r.set_id for r in rows}) == 1
    assert len(stored) <= 3
