from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from partnerledger import Ledger, open_tables
from partnerledger.jobs.upkeep import compact_tables
from partnerledger.sources import ledger as ledger_module
from partnerledger.sources.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_root,
)
from tests.support import (
    booking,
    extract,
    invoice,
    line,
    outbox,
    partner,
    make_request,
    stored,
    values,
)


@pytest.fixture
def data(tmp_path):
    return extract(
        tmp_path,
        partners=[partner(1), partner(2)],
        bookings=[booking(1)],
        invoices=[invoice(5)],
        invoice_line_items=[line(1, 9, 1)],
    )


def test_failed_write_publishes_no_tables(spark, data, out):
    with pytest.raises(Exception, match="broken on purpose"), Ledger(
        spark, data, out
    ).commit("job") as commit:
        commit.replace("partners", commit["partners"].limit(0))
        commit.replace(
            "bookings",
            commit["bookings"].withColumn("notes", F.raise_error("broken on purpose")),
        )
    assert values(Ledger(spark, data, out)["partners"], "partner_id") == [1, 2]


def test_commit_waits_for_background_writes_and_propagates_failures(spark, data, out):
    def filter_partners_async(commit, condition):
        commit.meanwhile(
            lambda: commit.replace(
                "partners", materialize(commit["partners"]).filter(condition)
            )
        )

    with pytest.raises(Exception, match="broken on purpose"), Ledger(
        spark, data, out
    ).commit("job") as commit:
        filter_partners_async(commit, F.raise_error("broken on purpose").isNull())
    checkpoints_before = set(Path(urlparse(get_checkpoint_root(spark)).path).iterdir())
    with scratch_scope(spark), Ledger(spark, data, out).commit("job") as commit:
        filter_partners_async(commit, "partner_id = 2")
    assert (
        stored(spark, out, "partners", "partner_id") == [2]
        and open_tables(spark, out).manifest.version == 1
    )
    assert (
        set(Path(urlparse(get_checkpoint_root(spark)).path).iterdir())
        == checkpoints_before
    )


def test_second_concurrent_commit_fails_and_retry_reads_latest_version(
    spark, data, out
):
    first = Ledger(spark, data, out)
    second = Ledger(spark, data, out)
    with pytest.raises(FileExistsError), second.commit("slow") as slow, first.commit(
        "fast"
    ) as fast:
        slow.replace("partners", slow["partners"].filter("partner_id = 2"))
        fast.replace("partners", fast["partners"].filter("partner_id = 1"))
    with second.commit("retry") as retry:
        assert values(retry["partners"], "partner_id") == [1]


def test_outbox_messages_are_published_exactly_once_after_commit(
    spark, data, out, stop_at
):
    def post_greetings():
        with Ledger(spark, data, out).commit("greet") as commit:
            greeting_exprs = (
                "partner_email AS message_key",
                "DATE '2025-06-01' AS message_month",
                "'Hi' AS body",
            )
            commit.post(mail=commit["partners"].selectExpr(*greeting_exprs))

    for failure_point in ("_commits", "outbox/mail"):
        with stop_at(failure_point):
            post_greetings()
        assert outbox(out, "mail") == []
    post_greetings()
    assert outbox(out, "mail") == [
        {"message_key": f"p{n}@test.example", "part_count": 1, "body": "Hi"}
        for n in (1, 2)
    ]


def test_compaction_preserves_merges_and_appends(spark, data, out, monkeypatch):
    monkeypatch.setattr(ledger_module, "MAX_FOLDERS", 2)
    ledger = Ledger(spark, data, out)
    expected = {1: "Partner 1", 2: "Partner 2"}
    for step, (upserted_id, deleted_id) in enumerate(
        [(3, 1), (3, 9), (1, 2), (4, 3), (3, 4)]
    ):
        with ledger.commit("step") as commit:
            upsert_df = spark.sql(
                f"SELECT {upserted_id}L AS partner_id, 'step {step}' AS partner_name"
            )
            commit.merge(
                "partners",
                upsert_df,
                remove=spark.sql(f"SELECT {deleted_id}L AS partner_id"),
            )
            commit.append("bookings", spark.sql(f"SELECT {step + 2}L AS booking_id"))
        expected = {
            key: name for key, name in expected.items() if key != deleted_id
        } | {upserted_id: f"step {step}"}
        assert stored(spark, out, "partners", "partner_id", "partner_name") == sorted(
            expected.items()
        )
    assert stored(spark, out, "bookings", "booking_id") == [1, 2, 3, 4, 5, 6]
    assert len(ledger.tables.layout("partners").changes) <= 2
    assert len(ledger.tables.layout("bookings").parts) <= 3

    folders = values(compact_tables(spark, data, out))
    for table in ("partners", "bookings"):
        table_folders = [folder for name, folder in folders if name == table]
        assert values(
            spark.read.parquet(*table_folders, recursiveFileLookup=True)
        ) == values(ledger[table])


def test_reserved_ids_skip_dangling_foreign_keys_and_are_never_reused(spark, data, out):
    with Ledger(spark, data, out).commit("first") as commit:
        assert commit.reserve_ids("invoices", 3) == 9
        commit.replace("invoices", commit["invoices"].limit(0))
    with Ledger(spark, data, out).commit("second") as commit:
        assert commit.reserve_ids("invoices", 1) == 12


def test_ledger_reads_new_feeds_but_retains_original_extract(
    spark, data, out, tmp_path
):
    with Ledger(spark, data, out).commit("first"):
        pass
    reopened = Ledger(
        spark,
        extract(tmp_path, "later", api_requests=[make_request(7, "note_add")]),
        out,
    )
    assert values(reopened["api_requests"], "request_id") == [7]
    assert values(reopened["partners"], "partner_id") == [1, 2]


def test_branching_leaves_source_ledger_unchanged(spark, data, out, tmp_path):
    with Ledger(spark, data, out).commit("first") as commit:
        commit.replace("partners", commit["partners"].filter("partner_id = 2"))
    branch = str(tmp_path / "branch")
    with Ledger(spark, out, branch).commit("second") as commit:
        commit.replace("bookings", commit["bookings"].limit(0))
    assert (
        stored(spark, branch, "partners", "partner_id"),
        stored(spark, branch, "bookings"),
    ) == ([2], [])
    assert (
        open_tables(spark, out).manifest.version,
        stored(spark, out, "bookings", "booking_id"),
    ) == (1, [1])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_root(spark)).path
        )
    assert not file.exists()


def test_checkpoint_root_uses_session_config():
    cluster = SimpleNamespace(
        conf={"spark.checkpoint.dir": "store"},
        sparkContext=SimpleNamespace(master="yarn"),
    )
    assert get_checkpoint_root(cluster) == "store"


def test_checkpoint_dir_is_required_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster)
