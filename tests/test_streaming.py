"""Test the streaming jobs on hand-written input batches, restarting the job for each batch."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import at, make_hit, collect_as_dict, make_logs_df, make_users_df
from visitloom.operators.normalize import normalize_accounts
from visitloom.sources.upserts import CHANGES_PARTITION
from visitloom.streaming import settling
from visitloom.streaming.base import read_log_stream
from visitloom.streaming.counts import HourlyActivity, TrendingProducts
from visitloom.streaming.ingest import LogIngest, UniqueHits
from visitloom.streaming.live_tables import LiveRepairedVisits, LiveUserFeatures
from visitloom.streaming.sequences import (
    PreviousVisitFill,
    UnclickedPageloads,
    UserSessions,
)


def may_timestamp(day_and_time):
    """Return the May 2018 timestamp for a day and time such as "10 12:00"."""
    return at(f"2018-05-{day_and_time}")


def make_stream_hit(log_id, event_time, received=None, **fields):
    return make_hit(
        log_id,
        event_time and str(may_timestamp(event_time)),
        received=str(may_timestamp(received or event_time)),
        **fields,
    )


class StreamHarness:
    """Run a streaming job against its own input directory."""

    def __init__(self, spark, base_dir, job_class, **options):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.folder = base_dir / "job"
        self.open = lambda: job_class(spark, str(self.folder), **options)

    def deliver(self, *hits):
        make_logs_df(self.spark, hits).write.mode("append").parquet(str(self.inbox))
        return self.restart()

    def restart(self, max_files=None):
        self.open().catch_up(read_log_stream(self.spark, str(self.inbox), max_files))
        return self.open()

    def forget_last_commit(self):
        """Replay the last micro-batch, simulating a crash between the sink write and Spark's checkpoint commit."""
        for commits_dir in self.folder.glob("checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        return self.restart()


@pytest.fixture
def replay(spark, tmp_path):
    return lambda job_class, **options: StreamHarness(
        spark, tmp_path, job_class, **options
    )


@pytest.fixture
def accounts(spark):
    return normalize_accounts(
        make_users_df(
            spark, [("U1", "2018-05-01", "B"), ("U1", None, "A"), ("U2", None, None)]
        )
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_partitions_by_day_and_quarantines_missing_timestamps(replay, accounts):
    stream = replay(LogIngest, accounts=accounts)
    stream.deliver(make_stream_hit(1, "20 10:00"), make_stream_hit(2, None, "20 10:00"))
    stream.deliver(
        make_stream_hit(3, "01 10:00", "21 10:00", user="U2"),
        make_stream_hit(4, "21 10:00", user=None),
    )
    job = stream.forget_last_commit()
    assert collect_as_dict(
        job.result(), "log_id", "visit_day", "has_account", "segment"
    ) == {
        1: (date(2018, 5, 20), True, "A"),
        3: (date(2018, 5, 1), True, None),
        4: (date(2018, 5, 21), False, None),
    }
    assert collect_as_dict(job.quarantined(), "log_id", "visit_datetime") == {2: None}
    assert len(list(stream.folder.glob("visits/visit_day=*"))) == 3


def test_deduplicates_across_restarts_up_to_lateness_limit(replay):
    stream = replay(UniqueHits)
    stream.deliver(
        make_stream_hit(1, "10 12:00", user=None),
        make_stream_hit(2, "10 12:00", user=None),
        make_stream_hit(3, "11 12:00"),
    )
    duplicate = make_stream_hit(4, "10 12:00", "11 12:00", user=None, product="P1")
    new_hit = make_stream_hit(5, "10 12:00", "11 12:00")
    stream.deliver(
        duplicate,
        new_hit,
        make_stream_hit(6, "10 11:59", "11 12:00"),
        make_stream_hit(7, "11 12:00", client=None),
    )
    hits = stream.forget_last_commit().result().select("user_id", "visit_ts")
    assert rows(hits) == [
        ("U1", may_timestamp("10 12:00")),
        ("U1", may_timestamp("11 12:00")),
        (None, may_timestamp("10 12:00")),
    ]


def test_hourly_counts_include_delayed_rows_and_quarantine_too_late_or_future_rows(
    replay,
):
    stream = replay(HourlyActivity)
    stream.deliver(
        make_stream_hit(1, "10 12:00"),
        make_stream_hit(2, "30 12:00", "10 12:30"),
        make_stream_hit(3, "11 12:00", os=None),
    )
    stream.deliver(
        make_stream_hit(4, "10 12:59", "11 12:59", user=None, activity="CLICK"),
        make_stream_hit(5, "10 12:58", "11 12:59"),
    )
    job = stream.forget_last_commit()
    assert rows(job.result()) == [
        (may_timestamp("10 12:00"), "linux", 2, 1, 1, 1),
        (may_timestamp("11 12:00"), None, 1, 0, 1, 0),
    ]
    assert rows(job.uncounted().select("log_id")) == [(2,), (5,)]


def test_running_job_stops_all_queries_when_one_fails(spark, replay, monkeypatch):
    def fail(*_):
        raise OSError("the disk is full")

    monkeypatch.setattr(HourlyActivity, "apply", fail)
    stream = replay(HourlyActivity)
    make_logs_df(spark, [make_stream_hit(1, "10 12:00")]).write.parquet(
        str(stream.inbox)
    )
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        stream.open().follow(
            read_log_stream(spark, str(stream.inbox)), every="1 second"
        )
    assert not spark.streams.active


def test_previously_unranked_product_can_rank_first(replay):
    stream = replay(TrendingProducts, count=1)
    job = stream.deliver(
        make_stream_hit(1, "10 12:00", product="a"),
        make_stream_hit(2, "10 12:00", product="b"),
    )
    assert set(
        collect_as_dict(job.result(), "window_start", "product_id").values()
    ) == {"a"}
    job = stream.deliver(make_stream_hit(3, "10 18:00", product="B"))
    assert collect_as_dict(job.result(), "window_start", "product_id", "pageloads") == {
        may_timestamp("09 18:00"): ("a", 1),
        **{may_timestamp(f"10 {hour}:00"): ("b", 2) for hour in ("00", "06", "12")},
        may_timestamp("10 18:00"): ("b", 1),
    }


def test_delayed_hit_merges_two_sessions(replay):
    stream = replay(UserSessions)
    job = stream.deliver(
        make_stream_hit(1, "10 23:40"),
        make_stream_hit(2, "11 00:40", client="W2"),
        make_stream_hit(3, "11 01:10:01"),
    )
    assert job.result().count() == 3
    stream.deliver(make_stream_hit(4, "11 00:10", "11 20:00", activity="click"))
    assert collect_as_dict(
        stream.forget_last_commit().result(), "start_ts", "end_ts", "hits", "clicks"
    ) == {
        may_timestamp("10 23:40"): (may_timestamp("11 00:40"), 3, 1),
        may_timestamp("11 01:10:01"): (may_timestamp("11 01:10:01"), 1, 0),
    }


@pytest.mark.parametrize("compact_every", [1, 20])
def test_forward_fill_orders_by_event_time_and_uses_finalized_visits(
    replay, compact_every
):
    stream = replay(PreviousVisitFill, compact_every=compact_every)
    stream.deliver(
        make_stream_hit(1, "10 10:00", product="a"),
        make_stream_hit(2, "10 12:00", product=None),
    )
    stream.deliver(
        make_stream_hit(3, "10 11:00", "10 13:00", product="b"),
        make_stream_hit(4, "10 14:00", product="c"),
    )
    stream.deliver(make_stream_hit(5, "15 10:00", client="W2", product=None))
    stream.deliver(
        make_stream_hit(6, "20 10:00", product=None),
        make_stream_hit(7, "20 11:00", product=None),
    )
    filled = collect_as_dict(
        stream.forget_last_commit().result(), "log_id", "product_id"
    )
    assert filled == {1: "a", 2: "b", 3: "b", 4: "c", 5: None, 6: "c", 7: None}


def test_batch_does_not_rewrite_pending_hourly_partitions(replay):
    stream = replay(PreviousVisitFill)
    pending = ["waiting-2018-05-10T20"]
    files = (
        stream.deliver(make_stream_hit(1, "10 10:00"), make_stream_hit(2, "10 20:00"))
        .table.read(pending)
        .inputFiles()
    )
    job = stream.deliver(make_stream_hit(3, "11 12:00"))
    assert (
        job.waiting == [*pending, "waiting-2018-05-11T12"]
        and job.table.read(pending).inputFiles() == files
    )


def test_unclicked_pageload_is_emitted_after_watermark_passes_click_window(replay):
    def collect_emitted(job):
        return collect_as_dict(job.result(), "log_id", "product_id")

    stream = replay(UnclickedPageloads)
    pageloads = make_stream_hit(1, "10 10:00", product="a"), make_stream_hit(
        2, "10 10:00", product="b"
    )
    assert not collect_emitted(
        stream.deliver(
            *pageloads, make_stream_hit(3, "11 10:30", product="c", activity="click")
        )
    )
    boundary_click = make_stream_hit(
        4, "10 10:30", "11 10:30", product="a", activity="click"
    )
    job = stream.deliver(
        boundary_click,
        make_stream_hit(5, "11 10:00", "11 10:31", product="c"),
        make_stream_hit(6, "11 10:31"),
    )
    assert collect_emitted(job) == {2: "b"}
    job.close()
    assert collect_emitted(job) == {2: "b", 6: "p1"}


def test_later_rows_insert_update_and_delete_repaired_visits(replay):
    def collect_visits(job):
        return collect_as_dict(job.result(), "log_id", "visit_ts", "activity")

    stream = replay(LiveRepairedVisits)
    initial_hits = (
        make_stream_hit(1, "10 10:00"),
        make_stream_hit(2, None, "10 10:00"),
        make_stream_hit(3, "12 10:00", activity=None),
    )
    job = stream.deliver(
        *initial_hits, make_stream_hit(4, None, "12 10:00", client="W2", user="U2")
    )
    assert collect_visits(job) == {
        1: (may_timestamp("10 10:00"), "pageload"),
        2: (may_timestamp("10 10:00"), "pageload"),
        3: (may_timestamp("12 10:00"), "pageload"),
    }
    stream.deliver(
        make_stream_hit(5, "01 10:00"),
        make_stream_hit(6, "11 10:00", user="U2", activity="click"),
    )
    assert collect_visits(stream.forget_last_commit()) == {
        1: (may_timestamp("10 10:00"), "pageload"),
        3: (may_timestamp("12 10:00"), "click"),
        4: (may_timestamp("11 10:00"), "pageload"),
        6: (may_timestamp("11 10:00"), "click"),
    }


@pytest.mark.parametrize("compact_every", [2, 20])
def test_live_features_include_inactive_accounts_and_count_replayed_batch_once(
    replay, accounts, compact_every
):
    stream = replay(LiveUserFeatures, accounts=accounts, compact_every=compact_every)
    stream.deliver(
        make_stream_hit(1, "22 10:00", product="a"),
        make_stream_hit(2, "23 10:00", user="stranger"),
    )
    stream.deliver(
        make_stream_hit(5, "08 10:00", "24 10:00", product="b"),
        make_stream_hit(6, "08 10:00", "24 10:00", product="a"),
    )
    stream.deliver(
        make_stream_hit(3, "14 10:00", "30 10:00", product="b"),
        make_stream_hit(4, "21 10:00", product="b"),
    )
    assert rows(stream.forget_last_commit().result()) == [
        ("U1", 2, 2, 27, "b", "linux", "a", 2, 0),
        ("U2", 0, 0, None, "Product101", None, "Product101", 0, 0),
    ]


@pytest.mark.parametrize(
    "job_class",
    [
        HourlyActivity,
        TrendingProducts,
        UniqueHits,
        PreviousVisitFill,
        UnclickedPageloads,
        UserSessions,
    ],
)
def test_result_is_independent_of_batch_size_when_files_overlap_in_time(
    spark, tmp_path, job_class
):
    labels = [
        {"product": "a"},
        {"product": None},
        {"product": "a", "activity": "click"},
        {"product": "b"},
        {},
        {},
        {},
    ]
    hits = [
        make_stream_hit(i, f"{10 + i // 7} 10:{i % 7 // 2}0", **labels[i % 7])
        for i in range(56)
    ]
    results = []
    for max_files in (None, 1):
        stream = StreamHarness(spark, tmp_path / str(max_files), job_class)
        for file_index in range(4):
            make_logs_df(spark, hits[file_index::4]).coalesce(1).write.mode(
                "append"
            ).parquet(str(stream.inbox))
        results.append(rows(stream.restart(max_files).result()))
    assert (
        stream.open().table.marks["batch"] == 3
        and results[0]
        and results[0] == results[1]
    )


def test_running_job_finalizes_visits_before_each_sleep(spark, replay, monkeypatch):
    def interrupt_sleep(seconds):
        raise InterruptedError(f"pause of {seconds} s")

    monkeypatch.setattr(settling, "sleep", interrupt_sleep)
    stream = replay(UnclickedPageloads)
    make_logs_df(
        spark, [make_stream_hit(1, "10 10:00"), make_stream_hit(2, "20 10:00")]
    ).write.parquet(str(stream.inbox))
    with pytest.raises(InterruptedError, match="120.0 s"):
        stream.open().follow(
            read_log_stream(spark, str(stream.inbox)), every="2 minutes"
        )
    assert rows(stream.open().result().select("log_id")) == [(1,)]


def test_visit_arriving_behind_watermark_is_quarantined(replay):
    stream = replay(UnclickedPageloads)
    stream.deliver(make_stream_hit(1, "10 10:00"), make_stream_hit(2, "20 10:00"))
    job = stream.deliver(make_stream_hit(3, "12 10:00"))
    assert rows(job.result().select("log_id")) == [(1,)] and rows(
        job.behind().select("log_id")
    ) == [(3,)]


@pytest.mark.parametrize("job_class", [LiveUserFeatures, UserSessions])
def test_batch_writes_only_affected_users(spark, replay, job_class):
    accounts = normalize_accounts(
        make_users_df(spark, [(f"U{i}", None, None) for i in range(100)])
    )
    stream = replay(
        job_class, **({"accounts": accounts} if job_class is LiveUserFeatures else {})
    )
    initial_result = stream.deliver(
        *(make_stream_hit(i, "22 10:00", user=f"U{i}") for i in range(100))
    ).result()
    job = stream.deliver(make_stream_hit(100, "22 10:10", user="U7"))
    assert (
        set(initial_result.inputFiles()) < set(job.result().inputFiles())
        and job.result().count() == 100
    )
    assert {
        row.user_id for row in job.table.stored.read([CHANGES_PARTITION]).collect()
    } == {"U7"}
