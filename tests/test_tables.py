from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tallyloft import storage
from tallyloft.errors import CheckFailedError, LoadError, MissingTableError
from tallyloft.quality.gates import not_empty
from tallyloft.warehouse import partitions
from tallyloft.warehouse.access import create_analyst_view
from tallyloft.warehouse.partitions import (
    replace_partitions,
    list_unreferenced_versions,
)
from tallyloft.warehouse.statements import run_sql
from tallyloft.warehouse.tables import BucketSpec, Schema, Table
from tests.support import assert_rows, final_plan, collect_tuples

PEOPLE_SCHEMA = "name STRING, gender STRING"
EXISTING_ROWS = [("Ada", "F"), ("Ada", "F"), (None, None)]
SCORES_SCHEMA = "score INT, ymd DATE"
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def people(schema, frame):
    table = schema.table("people")
    table.create("name VARCHAR(32), gender VARCHAR(8) DEFAULT 'unstated'")
    table.append(frame(PEOPLE_SCHEMA, EXISTING_ROWS))
    return table


def list_versions(table):
    return storage.entries(table.spark, table.folder())


@pytest.mark.parametrize("too_long", ["twelve chars", "F" + " " * 8])
@pytest.mark.parametrize(
    "load",
    [
        Table.replace,
        Table.publish,
        Table.append,
        lambda table, df: table.upsert(df, ["name"], ["gender"]),
    ],
)
def test_failed_load_leaves_rows_and_versions_unchanged(people, frame, load, too_long):
    versions_before = list_versions(people)
    batch_df = frame(
        PEOPLE_SCHEMA, [(f"n{n}", "M") for n in range(50)] + [("Bo", too_long)]
    )
    with pytest.raises(PySparkException, match="longer than 8"):
        load(people, batch_df.repartition(4))
    people.spark.catalog.refreshTable(people.sql_name)
    assert_rows(people.read(), EXISTING_ROWS)
    assert list_versions(people) == versions_before


def test_readers_see_previous_version_until_swap(people, frame):
    snapshot_df = people.read()
    people.replace(
        frame(PEOPLE_SCHEMA, [("Bo", "M")]),
        [lambda _: assert_rows(people.read(), EXISTING_ROWS)],
    )
    assert_rows(people.read(), [("Bo", "M")])
    assert_rows(snapshot_df, EXISTING_ROWS)


def test_replace_supports_self_referencing_query(people):
    people.replace(people.read().distinct())
    assert_rows(people.read(), set(EXISTING_ROWS))


def test_upsert_preserves_writes_from_another_session(people, frame):
    assert_rows(people.read(), EXISTING_ROWS)
    other_session_table = Schema(people.spark.newSession(), people.schema.name).table(
        people.name
    )
    other_session_table.replace(
        other_session_table.spark.sql("SELECT 'Bo' AS name, 'M' AS gender")
    )
    people.upsert(frame(PEOPLE_SCHEMA, [("Cy", "F")]), ["name"], ["gender"])
    assert_rows(people.read(), [("Bo", "M"), ("Cy", "F")])


def test_orphan_files_from_aborted_run_are_ignored(people, frame):
    frame(PEOPLE_SCHEMA, [("Left", "over")]).write.parquet(
        f"{people.folder()}/v-stopped"
    )
    people.replace(people.read())
    assert_rows(people.read(), EXISTING_ROWS)
    assert f"{people.folder()}/v-stopped" in list_unreferenced_versions(people)
    assert people.details()["location"] not in list_unreferenced_versions(people)


def test_append_ignores_task_output_from_killed_job(people, frame):
    orphan_task_path = (
        f"{people.details()['location']}/_temporary/0/task_202401150000_0001_m_000000"
    )
    frame(PEOPLE_SCHEMA, [("Left", "over")]).write.parquet(orphan_task_path)
    people.append(frame(PEOPLE_SCHEMA, [("Bo", "M")]))
    assert_rows(people.read(), [*EXISTING_ROWS, ("Bo", "M")])


@pytest.mark.parametrize("killed", ["before the move", "after the move"])
def test_interrupted_append_is_atomic(people, frame, monkeypatch, killed):
    original_move = storage.move
    new_rows = [("Bo", "M")] * 40

    def interrupt_move(*args):
        if killed == "after the move":
            original_move(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "move", interrupt_move)
        patch.setattr(storage, "discard", lambda *_: False)
        people.append(frame(PEOPLE_SCHEMA, new_rows).repartition(4))
    if killed == "before the move":
        assert_rows(people.read(), EXISTING_ROWS)
        people.append(frame(PEOPLE_SCHEMA, new_rows).repartition(4))
    assert_rows(people.read(), EXISTING_ROWS + new_rows)


@pytest.mark.parametrize("renames", [True, False])
def test_append_rewrites_table_only_without_atomic_rename(
    people, frame, monkeypatch, renames
):
    monkeypatch.setattr(storage, "moves_folders_at_once", lambda *_: renames)
    files_before = set(people.read().inputFiles())
    people.append(frame(PEOPLE_SCHEMA, [("Bo", "M")]))
    assert_rows(people.read(), [*EXISTING_ROWS, ("Bo", "M")])
    assert (files_before < set(people.read().inputFiles())) == renames


def test_insert_resolves_columns_by_position(schema, frame):
    table = schema.table("scores")
    table.create(f"{SCORES_SCHEMA}, note STRING DEFAULT 'none'")
    table.insert([(1, MONDAY, "a"), ("2", "2024-01-02", None)])
    table.insert(frame("note STRING, score DATE", [("3", WEDNESDAY)]))
    table.insert([])
    with pytest.raises(LoadError, match="4 columns"):
        table.insert([(4, MONDAY, "a", "surplus")])
    with pytest.raises(PySparkException, match="no valid int"):
        table.insert([(5,), (12.9,)])
    assert_rows(
        table.read(), [(1, MONDAY, "a"), (2, TUESDAY, None), (3, WEDNESDAY, "none")]
    )


def test_batch_without_matching_columns_is_rejected(people, frame):
    with pytest.raises(LoadError, match="none of"):
        people.replace(frame("x INT, y INT", [(1, 2)]))
    assert_rows(people.read(), EXISTING_ROWS)


def test_column_defaults_survive_replace_and_explicit_nulls_are_preserved(
    people, frame
):
    people.replace(frame("name STRING", [("Bo",)]))
    people.append(frame(PEOPLE_SCHEMA, [("Cy", None)]))
    people.spark.sql(f"INSERT INTO {people.sql_name} (name) VALUES ('Di')")
    assert_rows(people.read(), [("Bo", "unstated"), ("Cy", None), ("Di", "unstated")])


def test_rejected_initial_publish_does_not_create_table(schema, frame):
    with pytest.raises(CheckFailedError):
        schema.table("summary").publish(frame(PEOPLE_SCHEMA, []), [not_empty])
    assert not schema.table("summary").exists()


def test_publish_with_different_schema_recreates_table(people, frame):
    people.publish(frame("`group` INT, `mailing address` STRING", [(1, "here")]))
    assert people.read().columns == ["group", "mailing address"]
    assert_rows(people.read(), [(1, "here")])
    tables = people.spark.catalog.listTables(people.schema.name)
    assert [table.name for table in tables] == ["people"]


def test_failed_schema_change_restores_original_table(people, frame, monkeypatch):
    original_rename = Table._rename

    def failing_rename(table, target):
        if "_new_" in table.name:
            raise OSError("the catalog is down")
        original_rename(table, target)

    monkeypatch.setattr(Table, "_rename", failing_rename)
    with pytest.raises(OSError):
        people.publish(frame("id INT", [(1,)]))
    assert_rows(people.read(), EXISTING_ROWS)


def test_managed_table_is_never_dropped(schema, frame):
    managed_table = schema.table("managed")
    frame(PEOPLE_SCHEMA, EXISTING_ROWS).write.saveAsTable(managed_table.sql_name)
    with pytest.raises(LoadError, match="managed"):
        managed_table.create("id INT")
    assert_rows(managed_table.read(), EXISTING_ROWS)


def test_load_into_missing_table_raises(schema, frame):
    for load in (Table.append, Table.replace):
        with pytest.raises(MissingTableError, match="absent"):
            load(schema.table("absent"), frame(PEOPLE_SCHEMA, EXISTING_ROWS))


def test_clone_preserves_schema_and_is_independent_of_source(people, frame):
    clone = people.companion("clone")
    clone.publish(frame("earlier INT", [(1,)]))
    people.clone_to(clone)
    assert clone.columns() == people.columns()

    clone.append(frame("name STRING", [("Bo",)]))
    assert_rows(people.read(), EXISTING_ROWS)
    people.delete_all()
    assert_rows(people.read(), [])
    assert people.columns() == clone.columns()
    assert_rows(clone.read(), [*EXISTING_ROWS, ("Bo", "unstated")])


def test_schema_location_supports_special_characters(spark, frame, tmp_path):
    table = Schema.open(spark, "awkward_home", str(tmp_path / "it's here")).table(
        "order"
    )
    table.publish(frame(PEOPLE_SCHEMA, []))
    table.replace(frame(PEOPLE_SCHEMA, EXISTING_ROWS))
    assert_rows(table.read(), EXISTING_ROWS)
    assert [path.name for path in tmp_path.iterdir()] == ["it's here"]


@pytest.mark.parametrize("count", [3, 8])
def test_upsert_does_not_shuffle_bucketed_table(spark, schema, count):
    def make_batch(start, end, version):
        return spark.range(start, end).selectExpr(
            "nullif(id % 40, 0) AS id", f"{version} AS v"
        )

    unbucketed = schema.table("plain")
    bucketed = schema.table("bucketed")
    unbucketed.create("id BIGINT, v INT")
    bucketed.create("id BIGINT, v INT", buckets=BucketSpec(["id"], count))
    for table in (unbucketed, bucketed):
        table.replace(make_batch(0, 25, 1))
        table.append(make_batch(10, 30, 3))
        table.upsert(make_batch(20, 45, 2), ["id"], ["v"])
        table.upsert(make_batch(0, 0, 2), ["id"], ["v"])
        table.clone_to(table.companion("clone"))
        table.companion("clone").upsert(make_batch(0, 100, 2), ["ID"], ["v"])
    assert_rows(bucketed.read(), collect_tuples(unbucketed.read()))
    assert_rows(
        bucketed.companion("clone").read(),
        collect_tuples(unbucketed.companion("clone").read()),
    )

    for incoming_df in (make_batch(0, 5, 9), unbucketed.read()):
        merged_df = bucketed.buckets().distribute(
            bucketed.merged_with(incoming_df, ["id"], ["v"])
        )
        post_union_plan, _, union_inputs = final_plan(merged_df).partition("Union")
        target_side = [
            line
            for line in union_inputs.splitlines()
            if not line.lstrip().startswith(":")
        ]
        assert "Exchange" not in post_union_plan + "".join(target_side)
        assert "Bucketed: true" in "".join(target_side)


def test_only_refreshed_partitions_are_rewritten(schema, frame):
    history = schema.table("history")
    replace_partitions(
        history, frame(SCORES_SCHEMA, [(1, MONDAY), (2, TUESDAY)]), "ymd"
    )
    monday_file = (
        history.read()
        .filter(F.col("ymd") == MONDAY)
        .select(F.input_file_name())
        .first()
    )

    for _ in range(2):
        written_partitions = replace_partitions(
            history, frame(SCORES_SCHEMA, [(5, TUESDAY), (6, WEDNESDAY)]), "ymd"
        )
    assert written_partitions == ["2024-01-02", "2024-01-03"]
    assert_rows(history.read(), [(1, MONDAY), (5, TUESDAY), (6, WEDNESDAY)])
    assert tuple(monday_file) in collect_tuples(
        history.read().select(F.input_file_name())
    )
    assert len(list_unreferenced_versions(history)) == 1


def test_rows_are_assigned_correctly_across_many_new_partitions(schema, frame):
    rows = [(day, date(2024, 1, day)) for day in range(1, 21)]
    replace_partitions(schema.table("history"), frame(SCORES_SCHEMA, rows), "ymd")
    assert_rows(schema.table("history").read(), rows)


def test_failed_partition_refresh_preserves_existing_partitions(schema, frame):
    history = schema.table("history")
    replace_partitions(history, frame(SCORES_SCHEMA, [(1, MONDAY)]), "ymd")
    with pytest.raises(PySparkException):
        invalid_df = frame("score STRING, ymd DATE", [("7", MONDAY), ("ten", TUESDAY)])
        replace_partitions(history, invalid_df.repartition(2), "ymd")
    assert_rows(history.read(), [(1, MONDAY)])


def test_failed_partition_swap_rolls_back(schema, frame, monkeypatch):
    history = schema.table("history")
    existing_rows = [(1, MONDAY), (2, TUESDAY), (3, None)]
    replace_partitions(history, frame(SCORES_SCHEMA, existing_rows), "ymd")
    original_drop = partitions._drop

    def drop_then_fail_once(*args):
        original_drop(*args)
        monkeypatch.undo()
        raise OSError("the catalog is down")

    monkeypatch.setattr(partitions, "_drop", drop_then_fail_once)
    new_rows = [(5, MONDAY), (6, WEDNESDAY)]
    with pytest.raises(OSError):
        history.replace(frame(SCORES_SCHEMA, new_rows))
    assert_rows(history.read(), existing_rows)
    history.replace(frame(SCORES_SCHEMA, new_rows))
    history.append(frame(SCORES_SCHEMA, [(7, None)]))
    assert_rows(history.read(), [*new_rows, (7, None)])
    history.delete_all()
    assert_rows(history.read(), [])


def test_only_first_upsert_rewrites_unaffected_partitions(schema, frame):
    table = schema.table("by_day")
    schema_ddl = "id INT, version INT, ymd DATE"

    def upsert_and_list_files(*rows):
        table.upsert(frame(schema_ddl, rows), ["id", "ymd"], ["version"])
        return set(collect_tuples(table.read().select("ymd", F.input_file_name())))

    table.create(schema_ddl, partitioned_by="ymd")
    existing_rows = [(1, 1, MONDAY), (1, 2, MONDAY), (1, 5, TUESDAY), (1, 1, None)]
    for _ in range(2):
        table.replace(frame(schema_ddl, existing_rows))
        files_before = upsert_and_list_files()
        assert_rows(table.read(), [(1, 2, MONDAY), (1, 5, TUESDAY), (1, 1, None)])
    files_after = upsert_and_list_files((1, 3, TUESDAY), (2, 3, TUESDAY), (1, 3, None))
    assert [day for day, _ in files_after & files_before] == [MONDAY]
    assert_rows(
        table.read(), [(1, 2, MONDAY), (1, 5, TUESDAY), (2, 3, TUESDAY), (1, 3, None)]
    )


def test_analyst_view_excludes_pii_and_reflects_new_loads(people, frame):
    assert create_analyst_view(people).read().columns == ["name", "gender"]
    view = create_analyst_view(people, ["NAME"])
    people.replace(frame(PEOPLE_SCHEMA, [("Bo", "M")]))
    assert_rows(view.read(), [("M",)])
    with pytest.raises(AnalysisException):
        people.spark.sql(f"SELECT name FROM {view.sql_name}")


def test_unknown_pii_column_raises(people):
    with pytest.raises(LoadError, match="nmae"):
        create_analyst_view(people, ["nmae"])


def test_query_parameters_prevent_sql_injection(spark, people):
    payload = "Ada' OR true; -- \\"
    sql = "SELECT :name, count(*) FROM IDENTIFIER(:people) WHERE name = :name"
    assert_rows(
        run_sql(spark, sql, {"people": people, "name": payload}), [(payload, 0)]
    )
    assert_rows(
        run_sql(spark, sql, {"people": people.read(), "name": "Ada"}), [("Ada", 2)]
    )


@pytest.mark.parametrize("parameters", [{}, {"other": 1}])
def test_missing_query_parameter_raises(spark, parameters):
    with pytest.raises(AnalysisException, match="run_date"):
        run_sql(spark, "SELECT :run_date", parameters)
