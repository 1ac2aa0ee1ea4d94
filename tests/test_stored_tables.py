"""Test crash recovery, idempotency and out-of-order input for jobs that maintain stored tables."""

from datetime import date

import pytest
from pyspark.sql.functions import coalesce, dayofyear, lit

from tests.support import assert_matches_sql, assert_same_rows, make_df, collect_as_dict
from visitloom.plans import sql
from visitloom.plans.account_table import AccountTable
from visitloom.plans.backfill import backfill_features, read_backfill
from visitloom.plans.daily_rollup import DailyRollup, daily_counts
from visitloom.plans.feature_table import open_feature_table, refresh_feature_table
from visitloom.plans.raw_log import RawLog, apply_resends
from visitloom.plans.snapshot import LogSource, Snapshot
from visitloom.quality.validation import quarantine_logs
from visitloom.shop import Shop
from visitloom.sources import stored_table
from visitloom.sources.stored_table import (
    VersionedTable,
    partition_by_day,
    unused_folders,
)
from visitloom.sources.upserts import UpsertTable

MONDAY, TUESDAY, WEDNESDAY = (date(2018, 5, day) for day in (7, 8, 9))


@pytest.fixture
def shop(spark, awkward_dir):
    return Shop(spark, awkward_dir)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Run an action, simulating a crash after its next table update writes data files but before it commits."""

    def fail(*_):
        raise KeyboardInterrupt

    def run(action):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(VersionedTable, "commit", fail)
            action()

    return run


def make_dated_df(spark, *rows):
    return make_df(spark, "id long, day date", rows)


def test_merge_rewrites_only_affected_partitions(spark, path):
    table = VersionedTable(spark, path, partition_by_day("part", "day"))
    table.write(
        make_dated_df(spark, (1, MONDAY), (2, TUESDAY), (3, TUESDAY), (None, TUESDAY))
    )
    before = table.read()
    monday_files = table.read([str(MONDAY)]).inputFiles()
    outdated = make_dated_df(spark, (2, TUESDAY), (3, TUESDAY))
    table.merge(make_dated_df(spark, (2, WEDNESDAY), (None, TUESDAY)), ["id"], outdated)

    reopened = VersionedTable(spark, path, partition_by_day("part", "day"))
    assert collect_as_dict(reopened.read(), "id", "day") == {
        1: MONDAY,
        2: WEDNESDAY,
        None: TUESDAY,
    }
    assert reopened.read([str(MONDAY)]).inputFiles() == monday_files
    assert before.count() == 4
    assert [folder.rpartition("/")[2] for folder in unused_folders(spark, path)] == [
        f"part={TUESDAY}"
    ]


def test_append_compacts_only_fragmented_partitions(spark, path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PARTITION_FOLDERS", 3)
    table = VersionedTable(spark, path, partition_by_day("part", "day"))
    table.append(make_dated_df(spark, (0, MONDAY)))
    monday_files = table.read().inputFiles()
    for row_id in range(1, 6):
        table.append(make_dated_df(spark, (row_id, TUESDAY)))
        assert len(table.read([str(TUESDAY)]).inputFiles()) <= 3
    assert collect_as_dict(table.read(), "id", "day") == {0: MONDAY} | dict.fromkeys(
        range(1, 6), TUESDAY
    )
    assert table.read([str(MONDAY)]).inputFiles() == monday_files


def test_rejects_concurrent_writer_and_mismatched_partitioning(spark, path):
    first_writer, second_writer = (
        VersionedTable(spark, path, partition_by_day("part", "day")) for _ in range(2)
    )
    first_writer.write(make_dated_df(spark, (1, MONDAY)))
    with pytest.raises(FileExistsError):
        second_writer.write(make_dated_df(spark, (2, MONDAY)))
    with pytest.raises(ValueError, match="partitioned by"):
        VersionedTable(spark, path, partition_by_day("visit_day", "day"))


def test_merge_resends_handles_crashes_replays_and_out_of_order_batches(
    spark, shop, path, stop_before_commit
):
    resends = shop.table("log_resends")
    RawLog(spark, path).create(shop.logs())
    stop_before_commit(lambda: RawLog(spark, path).merge_resends(resends))
    for batch_filter in ("resend_id >= 60", "resend_id < 70", "resend_id >= 60"):
        RawLog(spark, path).merge_resends(resends.where(batch_filter))
    assert_matches_sql(RawLog(spark, path).read(), sql.MERGE_RESENT_LOGS, shop.data_dir)


def test_erase_closed_accounts_preserves_other_rows_and_is_idempotent(
    spark, shop, path
):
    raw_log = RawLog(spark, path)
    updates = shop.table("account_updates")
    raw_log.create(shop.logs())
    original = set(raw_log.read().collect())
    report = raw_log.erase_closed_accounts(updates).collect()
    remaining = set(raw_log.read().collect())
    version = raw_log.table.version
    assert remaining < original and len(remaining) == sum(
        day.rows_after for day in report
    )
    assert all(
        day.rows_after == day.rows_before
        for day in raw_log.erase_closed_accounts(updates).collect()
    )
    assert raw_log.table.version == version


def test_account_updates_are_idempotent_and_order_independent(spark, shop, path):
    updates = shop.table("account_updates")
    accounts = AccountTable(spark, path)
    accounts.create(shop.users())
    is_recent = coalesce(dayofyear("updated_at") > 140, lit(False))
    for batch_filter in (is_recent, ~is_recent):
        accounts.apply_updates(updates.where(batch_filter))
    versions = accounts.table.version, accounts.quarantine.version
    accounts.apply_updates(updates)
    assert (accounts.table.version, accounts.quarantine.version) == versions
    assert_matches_sql(accounts.read(), sql.UPSERT_ACCOUNTS, shop.data_dir)
    invalid = {
        row
        for row in updates.collect()
        if None in (row.user_id, row.updated_at, row.update_kind)
    }
    invalid |= set(updates.where("update_kind = 'Close'").collect())
    assert_same_rows(accounts.quarantine.read().collect(), invalid)


def test_rollup_counts_retried_or_replayed_delivery_exactly_once(
    spark, shop, path, stop_before_commit
):
    early = shop.logs().where("log_id < 2000")
    late = shop.logs().where("log_id >= 2000")
    assert DailyRollup(spark, path).add_delivery("early", early)
    stop_before_commit(lambda: DailyRollup(spark, path).add_delivery("late", late))
    assert DailyRollup(spark, path).add_delivery("late", late)
    assert not DailyRollup(spark, path).add_delivery("early", early)
    assert_same_rows(
        DailyRollup(spark, path).read().collect(), daily_counts(shop.logs()).collect()
    )


def test_snapshot_refresh_matches_rebuild_and_is_idempotent(
    spark, shop, path, monkeypatch
):
    def make_delivery(name, resends):
        corrected = (
            shop.logs()
            .join(resends, "log_id", "left_semi")
            .unionByName(resends.drop("resend_id"))
        )
        return LogSource(name, lambda: apply_resends(shop.logs(), resends)), corrected

    resends = shop.table("log_resends")
    original = LogSource("first", shop.logs)
    snapshot = Snapshot(spark, path)
    # The second delivery also reverts some corrections from the first.
    earlier = make_delivery("earlier", resends.where("resend_id < 60"))
    merged, corrected = make_delivery("merged", resends.where("resend_id >= 30"))
    rebuilt = Snapshot(spark, f"{path}/rebuilt").visits(merged).collect()
    snapshot.build_once(original)
    monkeypatch.setattr(
        Snapshot, "repair", lambda *_: pytest.fail("the snapshot was rebuilt")
    )
    for source, changed_logs in [earlier, (merged, corrected)]:
        snapshot.build_once(original)
        assert not snapshot.refresh(source, changed_logs).isEmpty()

    version = snapshot.table.version
    files = snapshot.table.read().inputFiles()
    assert_same_rows(snapshot.visits(merged).collect(), rebuilt)
    assert (
        snapshot.refresh(merged, corrected).isEmpty()
        and snapshot.table.version == version
    )
    assert snapshot.refresh(
        LogSource("the same rows, sent again", merged.load), corrected
    ).isEmpty()
    assert snapshot.table.read().inputFiles() == files


def test_upserts_write_only_changed_rows_until_compaction(spark, path):
    table = UpsertTable(
        spark, path, partition_by_day("part", "day"), ["id"], compact_every=3
    )
    table.merge(
        make_dated_df(spark, (1, MONDAY), (2, TUESDAY), (3, TUESDAY), (4, TUESDAY))
    )
    base_files = set(table.read().inputFiles())
    table.merge(
        make_dated_df(spark, (2, WEDNESDAY)),
        outdated=make_dated_df(spark, (2, TUESDAY), (3, TUESDAY)),
    )
    assert collect_as_dict(table.read(), "id", "day") == {
        1: MONDAY,
        2: WEDNESDAY,
        4: TUESDAY,
    }
    table.merge(make_dated_df(spark, (3, WEDNESDAY), (5, TUESDAY)))
    assert base_files < set(table.read().inputFiles())

    table.merge(make_dated_df(spark), outdated=make_dated_df(spark, (5, TUESDAY)))
    assert collect_as_dict(table.read(), "id", "day") == {
        1: MONDAY,
        2: WEDNESDAY,
        3: WEDNESDAY,
        4: TUESDAY,
    }
    assert (
        table.stored.read().count() == 4
        and len(base_files & set(table.read().inputFiles())) == 1
    )


def test_interrupted_feature_refresh_can_be_retried(spark, path, stop_before_commit):
    def refresh(**clicks):
        features = make_df(spark, "user_id string, clicks_7d long", clicks.items())
        return collect_as_dict(
            refresh_feature_table(open_feature_table(spark, path), features),
            "user_id",
            "change",
            "clicks_7d",
        )

    assert refresh(a=1, b=None, c=3) == {
        "a": ("insert", 1),
        "b": ("insert", None),
        "c": ("insert", 3),
    }
    stop_before_commit(lambda: refresh(a=None, b=None, d=4))
    changes = {
        "a": ("update", None),
        "b": ("same", None),
        "c": ("delete", 3),
        "d": ("insert", 4),
    }
    assert refresh(a=None, b=None, d=4) == changes
    assert refresh(a=None, b=None, d=4) == {
        "a": ("same", None),
        "b": ("same", None),
        "d": ("same", 4),
    }


def test_backfill_skips_completed_dates_and_recomputes_only_requested_dates(
    spark, shop, tmp_path
):
    first = date(2018, 5, 28)
    second = date(2018, 6, 4)

    def backfill(*end_dates, **options):
        return backfill_features(
            shop.users(), shop.logs(), str(tmp_path), end_dates, **options
        )

    assert backfill(first) == [first]
    (tmp_path / str(second) / "run-000001").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match=str(second)):
        read_backfill(spark, str(tmp_path), [first, second])
    assert backfill(first, second) == [second]
    before = read_backfill(spark, str(tmp_path), [first, second])
    assert backfill(first, redo=True) == [first]
    after = read_backfill(spark, str(tmp_path), [first, second])
    assert {
        str(second) in name
        for name in set(before.inputFiles()) & set(after.inputFiles())
    } == {True}
    assert_same_rows(after.collect(), before.collect())


def test_every_log_row_is_either_accepted_or_quarantined(shop, path):
    accepted, quarantined = quarantine_logs(shop.logs(), shop.accounts(), path)
    assert not accepted.isEmpty() and not quarantined.isEmpty()
    assert_same_rows(
        accepted.union(quarantined.drop("reasons")).collect(), shop.logs().collect()
    )
