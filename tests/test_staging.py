import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chunkwell.functions.ids import derive_doc_id, parse_chunk_number
from chunkwell.operators.skew import SLICE_BITS
from chunkwell.operators.staging import (
    StagingError,
    assign_ids,
    dry_run,
    dry_run_parts,
    limit_by_position,
    validate,
)
from tests.comparing import evaluate_expression, collect_sorted_tuples


def chunks(spark, **columns):
    num_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(
        pa.table(
            {"row_no": range(num_rows), "text_chunk": ["text"] * num_rows} | columns
        )
    )


def test_doc_id_is_derived_from_path(spark):
    cases = {
        "file:/corpus/alpha.pdf": "alpha-b8379310",
        "\u2003file:/corpus/alpha.pdf\n": "alpha-b8379310",
        "file:/other/alpha.pdf": "alpha-f375e10c",
        "file:/corpus/b c.pdf": "b c-44ecb5f6",
        "file:/corpus/b%20c.pdf": "b%20c-a997a54e",
        "file:/corpus/2401.00001v2.pdf": "2401.00001v2-a8041cb5",
        "file:/corpus/é#1.pdf": "é-b8f59011",
        "/corpus/é#1.pdf": "é#1-5b3fb39b",
        "https://example.org/p/x.pdf;v=1?dl=1#top": "x-fc70b4d5",
        "file:/corpus/x;v.pdf": "x;v-ab06dedc",
        "/corpus/dir/": "dir-efe25d83",
        "/corpus/.hidden": ".hidden-435f22d2",
        "https://example.org": "434178b2",
        "": "da39a3ee",
        None: None,
    }
    assert evaluate_expression(spark, derive_doc_id, list(cases)) == list(
        cases.values()
    )


def test_parse_chunk_number_truncates_toward_zero(spark):
    valid = {
        "3": 3,
        "003": 3,
        " 3 ": 3,
        "3.7": 3,
        "-3.7": -3,
        ".5": 0,
        "-0.5": 0,
        "3.": 3,
        "3e1": 30,
        "+2": 2,
    }
    valid |= {
        "2.99999999999999999": 2,
        "999999999999999.99": 10**15 - 1,
        "0.00120e4": 12,
        "1234e-2": 12,
    }
    valid |= {"0e99999999999": 0, "7e-99999999999": 0, "0" * 30 + "5": 5}
    invalid = [None, "", "x", ".", "-", "e1", "1e99999999999", "1" + "0" * 15]
    invalid += ["2d", "NaN", "inf", "1,5", "1e15", "1e40", "3\n"]
    assert evaluate_expression(spark, parse_chunk_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert evaluate_expression(spark, parse_chunk_number, [2.9, 1e7, float("nan")]) == [
        2,
        10**7,
        None,
    ]


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        (dict(other=["a"]), "missing_identity"),
        (dict(source_path=["a", None], chunk_id=["x", "1"]), "null_path"),
        (dict(doc_id=["a", None], chunk_id=["x", "1"]), "null_doc_id"),
        (dict(doc_id=["a", "b"], chunk_id=["1", None]), "bad_chunk_id"),
    ],
)
def test_validate_rejects_missing_or_invalid_identifiers(spark, columns, problem):
    with pytest.raises(StagingError, match=problem):
        validate(chunks(spark, **columns))
    with pytest.raises(StagingError, match="missing_text"):
        validate(chunks(spark, **columns).drop("text_chunk"))


def test_supplied_doc_ids_are_cast_to_string_and_require_no_path(spark):
    chunks_df = chunks(spark, doc_id=[7, 8, 7], text_chunk=["a", None, "c"])
    assert (validate(chunks_df), validate(chunks_df, "row_no")) == ((3, 3), (3, 2))
    assert validate(chunks_df.filter("false"), "row_no") == (0, 0)
    assert collect_sorted_tuples(
        assign_ids(chunks_df, "row_no"), "id", "doc_id", "text_chunk", "source_path"
    ) == [
        ("7:1", "7", "a", None),
        ("7:2", "7", "c", None),
        ("8:1", "8", "", None),
    ]


def test_limit_by_position_keeps_first_rows(spark):
    interleaved_df = chunks(spark, doc_id=list("ABAAB"))
    for limit, expected_ids in {
        0: [],
        3: ["A:1", "B:1", "A:2"],
        9: ["A:1", "B:1", "A:2", "A:3", "B:2"],
    }.items():
        staged_df = assign_ids(
            limit_by_position(interleaved_df, "row_no", limit), "row_no"
        )
        assert collect_sorted_tuples(staged_df, "row_no", "id") == list(
            enumerate(expected_ids)
        )
    with pytest.raises(ValueError, match="negative"):
        limit_by_position(interleaved_df, "row_no", -1)


def test_dry_run_validates_each_table_independently(spark):
    loads_df = chunks(
        spark,
        load=[1, 2, 1, 3, 3],
        doc_id=["a", "a", "a", "a", None],
        row_no=[0, 1, 10**9, 3, 4],
    )
    assert collect_sorted_tuples(dry_run(loads_df, "load", "row_no")) == [
        (1, None, ["a:1", "a:2"]),
        (2, None, ["a:1"]),
        (3, "null_doc_id", None),
    ]
    assert (
        collect_sorted_tuples(
            dry_run(loads_df.drop("doc_id"), "load", "row_no"), "error"
        )
        == [("missing_identity",)] * 3
    )


def test_dry_run_splits_large_table_into_bounded_parts(spark):
    part_size = 1 << SLICE_BITS
    loads_df = chunks(
        spark,
        load=[1] * (2 * part_size + 1) + [2],
        doc_id=["a"] * (2 * part_size + 1) + [None],
    )
    *valid_parts, rejected_part = collect_sorted_tuples(
        dry_run_parts(loads_df, "load", "row_no")
    )
    assert [(*row, len(ids)) for *row, ids in valid_parts] == [
        (1, 0, None, part_size),
        (1, 1, None, part_size),
        (1, 2, None, 1),
    ]
    assert [record_id for *_, ids in valid_parts for record_id in ids] == [
        f"a:{number + 1}" for number in range(2 * part_size + 1)
    ]
    assert rejected_part == (2, 2, "null_doc_id", None)
    assert (
        collect_sorted_tuples(
            dry_run_parts(loads_df.drop("doc_id"), "load", "row_no"), "error"
        )
        == [("missing_identity",)] * 4
    )
