"""Brute-force reference implementations for results that cannot be expressed in SQL.

Each ``check_`` function takes a plan's output rows and the data directory, and asserts the expected invariants.
"""

from __future__ import annotations

import codecs
import json
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex

from chunkwell.plans import (
    loading_sql,
    search_sql,
    shared_sql,
    streams_sql,
    upkeep_sql,
    vectors_sql,
)
from chunkwell.plans.inputs import PDF_FOLDER
from chunkwell.settings import (
    DEFAULT_COLLECTION,
    DEFAULT_QUESTION,
    EMBEDDING_DIM,
    RECORD_KEY,
)
from chunkwell.sources.tables import table_path
from tests.comparing import assert_same_rows, run_sql

Rows = list[dict]


@cache
def read_table_rows(data_dir: str, name: str) -> Rows:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def group_rows(rows: Rows, *keys: str) -> dict[tuple, Rows]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def windows(text: str, size: int = 500, overlap: int = 50) -> list[str]:
    words = text.split()
    starts = [
        start
        for start in range(0, len(words), size - overlap)
        if start == 0 or start + overlap < len(words)
    ]
    return [" ".join(words[start : start + size]) for start in starts]


def filter_valid_vectors(rows: Rows, column: str = "embedding") -> Rows:
    def is_valid(vector: list | None) -> bool:
        return (
            vector is not None
            and len(vector) == EMBEDDING_DIM
            and np.isfinite(np.array(vector, dtype=float)).all()
        )

    return [row for row in rows if is_valid(row[column])]


def normalize_vectors(vectors: list) -> np.ndarray:
    matrix = (
        np.array(vectors, dtype=float) if len(vectors) else np.zeros((0, EMBEDDING_DIM))
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def cosine_distance_matrix(left: Rows, right: Rows) -> np.ndarray:
    return (
        1
        - normalize_vectors([row["embedding"] for row in left])
        @ normalize_vectors([row["embedding"] for row in right]).T
    ).round(6)


def embedded(data_dir: str, rows: Rows, text_column: str) -> Rows:
    model = {
        row["token"]: np.array(row["weights"])
        for row in filter_valid_vectors(
            read_table_rows(data_dir, "encoder_vocab"), "weights"
        )
    }

    def sum_token_vectors(row: dict) -> np.ndarray:
        tokens = regex.findall(r"\p{L}+", (row[text_column] or "").lower())
        return sum(
            (model[token] for token in tokens if token in model),
            np.zeros(EMBEDDING_DIM),
        )

    vectors = (
        normalize_vectors([sum_token_vectors(row) for row in rows])
        .astype(np.float32)
        .tolist()
    )
    return [row | {"embedding": vector} for row, vector in zip(rows, vectors)]


def load_embedded_questions(data_dir: str) -> Rows:
    questions_by_id = {
        row["query_id"]: {
            "query_id": row["query_id"],
            "collection_name": (
                DEFAULT_COLLECTION
                if row["collection_name"] is None
                else row["collection_name"]
            ),
            "query_text": (row["query_text"] or "").strip() or DEFAULT_QUESTION,
        }
        for row in read_table_rows(data_dir, "questions")
    }
    return embedded(data_dir, list(questions_by_id.values()), "query_text")


def rank_by_distance(
    queries: Rows, records: Rows
) -> list[list[tuple[float, tuple[str, str]]]]:
    """Return the (distance, key) pairs of all records for each query, nearest first."""
    keys = [(record["collection_name"], record["id"]) for record in records]
    return [
        sorted(zip(row.tolist(), keys))
        for row in cosine_distance_matrix(queries, records)
    ]


def parse_pdf_pages(content: bytes | None) -> list[str] | None:
    """Extract page text from a simple PDF by scanning its objects sequentially, ignoring the cross-reference table."""
    if (
        not content
        or not content.startswith(b"%PDF-")
        or not content.endswith(b"%%EOF\n")
    ):
        return None
    if b"/Encrypt" in content[content.rindex(b"trailer") :]:
        return None
    objects = dict(re.findall(rb"(?s)(\d+) 0 obj\n(.*?)\nendobj\n", content))
    page_tree = next(
        body for body in objects.values() if body.startswith(b"<< /Type /Pages")
    )
    pages = []
    for page_ref in re.findall(rb"(\d+) 0 R", page_tree):
        header, _, data = objects[
            re.search(rb"/Contents (\d+)", objects[page_ref])[1]
        ].partition(b"\nstream\n")
        try:
            data = zlib.decompress(data) if b"Flate" in header else data
        except zlib.error:
            return None
        lines = [line[1:-7] for line in data.split(b"\n") if line.endswith(b") Tj T*")]
        octal_escaped = re.sub(
            rb"\\([()\\])", lambda match: b"\\%03o" % match[1][0], b"\n".join(lines)
        )
        pages.append(
            codecs.decode(octal_escaped, "unicode_escape")
            .encode("latin-1")
            .decode("cp1252")
        )
    return pages


def is_ingestible(file: dict) -> bool:
    name = file["path"].removeprefix(PDF_FOLDER)
    return (
        "/" not in name
        and name.endswith(".pdf")
        and name[0] not in "_."
        and file["content"] != b""
    )


def build_file_chunks(file: dict) -> Rows:
    texts = (
        windows("\n".join(parse_pdf_pages(file["content"]) or []))
        if is_ingestible(file)
        else []
    )
    return [
        dict(source_path=file["path"], chunk_id=chunk_id, text_chunk=text)
        for chunk_id, text in enumerate(texts, 1)
    ]


def build_file_records(data_dir: str, files: Rows) -> dict[str, dict]:
    schema = pa.schema(
        dict(source_path=pa.string(), chunk_id=pa.int64(), text_chunk=pa.string())
    )
    with duckdb.connect() as connection:
        connection.register(
            "chunks",
            pa.Table.from_pylist(
                [c for file in files for c in build_file_chunks(file)], schema
            ),
        )
        keyed_chunks = connection.execute(
            f"""WITH {shared_sql.build_doc_id_cte("named", "chunks")}
            SELECT doc_id || ':' || row_number() OVER (PARTITION BY doc_id ORDER BY source_path, chunk_id),
                source_path, text_chunk, {shared_sql.snippet_sql("text_chunk")}, '{DEFAULT_COLLECTION}'
            FROM named"""
        ).fetchall()
    rows = [
        dict(
            zip(["id", "source_path", "text_chunk", "snippet", "collection_name"], row)
        )
        for row in keyed_chunks
    ]
    return {row["id"]: row for row in embedded(data_dir, rows, "text_chunk")}


def get_latest_versions(files: Rows) -> Rows:
    sorted_files = sorted(
        files, key=lambda file: (file["modified_at"], file.get("arrival_id", -np.inf))
    )
    return list({file["path"]: file for file in sorted_files}.values())


def check_extracted_text(rows: Rows, data_dir: str) -> None:
    def build_expected_row(file: dict) -> dict:
        pages = parse_pdf_pages(file["content"])
        text = "\n".join(pages or [])
        cleaned = re.sub(r"[\t-\r ]+", " ", text).strip(" ")
        count = None if pages is None else len(pages)
        return dict(
            path=file["path"],
            readable=pages is not None,
            page_count=count,
            raw_text=text,
            clean_text=cleaned,
        )

    assert_same_rows(
        rows,
        [build_expected_row(file) for file in read_table_rows(data_dir, "pdf_files")],
    )


def check_ingested_chunks(rows: Rows, data_dir: str) -> None:
    assert_same_rows(
        rows,
        [
            chunk
            for file in read_table_rows(data_dir, "pdf_files")
            for chunk in build_file_chunks(file)
        ],
    )


def check_page_spans(rows: Rows, data_dir: str) -> None:
    files = read_table_rows(data_dir, "pdf_files")
    expected = []
    records = group_rows(
        list(build_file_records(data_dir, files).values()), "source_path"
    )
    for file in filter(is_ingestible, files):
        ids = sorted(
            (record["id"] for record in records[file["path"],]),
            key=lambda key: int(key.rpartition(":")[2]),
        )
        page_markers = [
            f"{page_number} " * len(page.split())
            for page_number, page in enumerate(
                parse_pdf_pages(file["content"]) or [], 1
            )
        ]
        for index, pages in enumerate(map(str.split, windows("".join(page_markers)))):
            span = dict(first_page=int(pages[0]), last_page=int(pages[-1]))
            expected.append(
                dict(source_path=file["path"], chunk_id=index + 1, id=ids[index]) | span
            )
    assert_same_rows(rows, expected)


def check_streamed_chunks(rows: Rows, data_dir: str) -> None:
    files = get_latest_versions(read_table_rows(data_dir, "pdf_arrivals"))
    assert_same_rows(
        rows,
        [
            chunk | select_fields(file, "arrival_id")
            for file in files
            for chunk in build_file_chunks(file)
        ],
    )


def check_loss_report(rows: Rows, data_dir: str) -> None:
    totals = defaultdict(Counter)
    for file in read_table_rows(data_dir, "pdf_files"):
        pages = parse_pdf_pages(file["content"]) if is_ingestible(file) else None
        chunks = build_file_chunks(file)
        status = "unreadable" if pages is None else "chunked" if chunks else "no_text"
        totals[status if is_ingestible(file) else "skipped"].update(
            file_count=1,
            total_bytes=len(file["content"] or b""),
            page_count=len(pages or []),
            chunk_count=len(chunks),
        )
    assert_same_rows(
        rows, [{"outcome": outcome, **counts} for outcome, counts in totals.items()]
    )


def check_answers_from_pdfs(rows: Rows, data_dir: str) -> None:
    records = build_file_records(data_dir, read_table_rows(data_dir, "pdf_files"))
    questions = [
        question
        for question in load_embedded_questions(data_dir)
        if question["collection_name"] == DEFAULT_COLLECTION
    ]
    expected = [
        dict(
            query_id=question["query_id"],
            rank=rank,
            **select_fields(records[key], "id", "source_path"),
            distance=distance,
        )
        | select_fields(records[key], "snippet")
        for question, ranking in zip(
            questions, rank_by_distance(questions, list(records.values()))
        )
        for rank, (distance, (_, key)) in enumerate(ranking[:10], 1)
    ]
    assert_same_rows(rows, expected)


def check_refreshed_corpus(rows: Rows, data_dir: str) -> None:
    before = build_file_records(data_dir, read_table_rows(data_dir, "pdf_files"))
    after = build_file_records(
        data_dir,
        get_latest_versions(
            read_table_rows(data_dir, "pdf_files")
            + read_table_rows(data_dir, "pdf_arrivals")
        ),
    )

    def classify_change(key: str) -> str:
        if key in before and key in after:
            return (
                "same"
                if before[key]["text_chunk"] == after[key]["text_chunk"]
                else "changed"
            )
        return "stale" if key in before else "added"

    columns = ["id", "source_path", "text_chunk", "embedding"]
    assert_same_rows(
        rows,
        [
            select_fields(record, *columns) | {"state": classify_change(key)}
            for key, record in (before | after).items()
        ],
    )


def check_synced_corpus(rows: Rows, data_dir: str) -> None:
    def get_version(file: dict | None) -> tuple | None:
        return file and (file["modified_at"], file["content"] and len(file["content"]))

    initial_files, synced_files, expected = (
        read_table_rows(data_dir, "pdf_files"),
        {},
        [],
    )
    for run, files in enumerate(
        [
            initial_files,
            get_latest_versions(
                initial_files + read_table_rows(data_dir, "pdf_arrivals")
            ),
            initial_files,
        ],
        1,
    ):
        current_files = {
            file["path"]: file | {"extracted_in": run}
            for file in files
            if is_ingestible(file)
        }
        synced_files = current_files | {
            path: file
            for path, file in synced_files.items()
            if get_version(file) == get_version(current_files.get(path))
        }
        for record in build_file_records(
            data_dir, list(synced_files.values())
        ).values():
            fields = select_fields(
                record, "id", "source_path", "text_chunk", "embedding"
            )
            expected.append(
                {"run": run}
                | fields
                | select_fields(synced_files[record["source_path"]], "extracted_in")
            )
    assert_same_rows(rows, expected)


def check_unreferenced_files(rows: Rows, data_dir: str) -> None:
    expected_kinds = {
        ("chunks", "replaced_chunks"),
        ("store/records", "unused_pointer"),
        ("store/index/entries", "unused_rows"),
    }
    assert expected_kinds <= set(group_rows(rows, "table", "kind")) and len(
        group_rows(rows, "path")
    ) == len(rows)
    assert (
        not any(row["path"].startswith("chunks/") for row in rows)
        and sum(row["size_bytes"] for row in rows) > 0
    )


def check_json_answers(rows: Rows, data_dir: str) -> None:
    def drop_nulls(value: object) -> object:
        return (
            {k: drop_nulls(v) for k, v in value.items() if v is not None}
            if isinstance(value, dict)
            else value
        )

    records_by_key = group_rows(
        read_table_rows(data_dir, "stored_records"), "collection_name", "id"
    )
    envelopes = {
        envelope["query_id"]: envelope
        for envelope in run_sql(search_sql.RESULT_ENVELOPES_SQL, data_dir)
    }
    assert sorted(row["query_id"] for row in rows) == sorted(envelopes)
    for row in rows:
        envelope = envelopes[row["query_id"]]
        text, name = envelope["query_text"], envelope["collection_name"]
        hits = [
            drop_nulls(
                hit | select_fields(records_by_key[name, hit["id"]][0], "metadata")
            )
            for hit in envelope["results"]
        ]
        assert json.loads(row["result_json"]) == dict(
            query=text, top_k=10, collection_name=name, results=hits
        )
        assert set(filter(str.isalpha, text)) <= set(row["result_json"])
        if "hit_ids" in row:
            assert (row["query_text"], row["hit_count"]) == (text, len(hits))
            assert row["hit_ids"] == [hit["id"] for hit in hits]


def check_diverse_hits(rows: Rows, data_dir: str) -> None:
    collections = group_rows(
        filter_valid_vectors(read_table_rows(data_dir, "stored_records")),
        "collection_name",
    )
    expected = []
    for (name,), questions in group_rows(
        load_embedded_questions(data_dir), "collection_name"
    ).items():
        records = collections[name,]
        index_by_id = {record["id"]: index for index, record in enumerate(records)}
        pairwise_distances = cosine_distance_matrix(records, records)
        for question, ranking in zip(questions, rank_by_distance(questions, records)):
            candidates, selected = {
                key: distance for distance, (_, key) in ranking[:50]
            }, []
            while candidates and len(selected) < 10:
                diversity = {
                    key: min(
                        (
                            pairwise_distances[index_by_id[key], index_by_id[other]]
                            for other in selected
                        ),
                        default=0,
                    )
                    for key in candidates
                }
                selected.append(
                    min(
                        (round(candidates[key] - diversity[key], 6), key)
                        for key in candidates
                    )[1]
                )
                hit = dict(
                    rank=len(selected),
                    id=selected[-1],
                    distance=candidates.pop(selected[-1]),
                )
                expected.append(select_fields(question, "query_id") | hit)
    assert_same_rows(rows, expected)


def validate_approximate_hits(
    hits: Rows, ranking: list[tuple[float, tuple[str, str]]]
) -> list[bool]:
    """Validate the count, uniqueness, distances and order of ANN hits; return whether each is in the exact top k."""
    true_distance = {key: distance for distance, key in ranking}
    sorted_hits = sorted(hits, key=lambda hit: hit["rank"])
    keys = [(hit["collection_name"], hit["id"]) for hit in sorted_hits]
    assert [hit["rank"] for hit in sorted_hits] == list(
        range(1, min(10, len(ranking)) + 1)
    )
    assert [(hit["distance"], key) for hit, key in zip(sorted_hits, keys)] == sorted(
        {(true_distance[k], k) for k in keys}
    )
    return [hit["distance"] <= ranking[len(hits) - 1][0] for hit in hits]


def assert_pass_rate(outcomes: list[bool], min_rate: float = 0.9) -> None:
    assert sum(outcomes) >= min_rate * len(
        outcomes
    ), f"only {sum(outcomes)} of {len(outcomes)}"


def check_index_search(rows: Rows, data_dir: str, records: Rows | None = None) -> None:
    queries = filter_valid_vectors(read_table_rows(data_dir, "query_vectors"))
    hits = group_rows(rows, "vector_id")
    rankings = rank_by_distance(
        queries,
        filter_valid_vectors(
            read_table_rows(data_dir, "stored_records") if records is None else records
        ),
    )
    outcomes = []
    for query, ranking in zip(queries, rankings):
        outcomes += validate_approximate_hits(hits[query["vector_id"],], ranking)
    assert len(outcomes) == len(rows)
    assert_pass_rate(outcomes)


def check_updated_index_search(rows: Rows, data_dir: str) -> None:
    records = run_sql(loading_sql.RECORDS_AFTER_LOADS_SQL, data_dir)
    check_index_search(rows, data_dir, records)
    upsert_outcomes = run_sql(loading_sql.UPSERT_OUTCOMES_SQL, data_dir)
    upserted_keys = {
        (row["collection_name"], row["id"])
        for row in upsert_outcomes
        if row["effect"] != "kept"
    }
    assert all(
        row["loaded"] == ((row["collection_name"], row["id"]) in upserted_keys)
        for row in rows
    )
    queries = filter_valid_vectors(read_table_rows(data_dir, "query_vectors"))
    hit_keys = set(group_rows(rows, "vector_id", "collection_name", "id"))
    exact_rankings = zip(
        queries, rank_by_distance(queries, filter_valid_vectors(records))
    )
    assert_pass_rate(
        [
            (q["vector_id"], *key) in hit_keys
            for q, ranking in exact_rankings
            for _, key in ranking[:10]
            if key in upserted_keys
        ]
    )


def check_indexed_questions(rows: Rows, data_dir: str) -> None:
    records = filter_valid_vectors(read_table_rows(data_dir, "stored_records"))
    hits = group_rows(rows, "query_id")
    collections = group_rows(records, "collection_name")
    records_by_key = group_rows(records, "collection_name", "id")
    for (name,), questions in group_rows(
        load_embedded_questions(data_dir), "collection_name"
    ).items():
        outcomes = []
        for question, ranking in zip(
            questions, rank_by_distance(questions, collections[name,])
        ):
            query_hits = hits.pop((question["query_id"],), [])
            assert all(
                hit["text_chunk"] == records_by_key[name, hit["id"]][0]["text_chunk"]
                for hit in query_hits
            )
            outcomes += validate_approximate_hits(
                [hit | {"collection_name": name} for hit in query_hits], ranking
            )
        assert_pass_rate(outcomes)
    assert not hits


def load_records_with_doc_id(data_dir: str) -> Rows:
    records = filter_valid_vectors(read_table_rows(data_dir, "stored_records"))
    with_doc_id = [
        record | {"doc_id": (record["metadata"] or {}).get("doc_id")}
        for record in records
    ]
    return [record for record in with_doc_id if record["doc_id"] is not None]


def check_indexed_related_papers(rows: Rows, data_dir: str) -> None:
    papers = [
        dict(
            collection_name=name,
            id=doc_id,
            doc_id=doc_id,
            embedding=normalize_vectors([r["embedding"] for r in records]).sum(axis=0),
        )
        for (name, doc_id), records in group_rows(
            load_records_with_doc_id(data_dir), "collection_name", "doc_id"
        ).items()
    ]
    indexed_papers = [
        paper | {"embedding": paper["embedding"].astype(np.float32)} for paper in papers
    ]
    check_neighbours(
        [
            row | dict(id=row["doc_id"], neighbour_id=row["related_doc_id"])
            for row in rows
        ],
        indexed_papers,
    )


def check_neighbour_graph(rows: Rows, data_dir: str) -> None:
    check_neighbours(rows, load_records_with_doc_id(data_dir))


def check_neighbours(rows: Rows, records_with_doc_id: Rows) -> None:
    hits = group_rows(rows, "collection_name", "id")
    outcomes = []
    for (name,), records in group_rows(records_with_doc_id, "collection_name").items():
        doc_ids = {record["id"]: record["doc_id"] for record in records}
        for record, ranking in zip(records, rank_by_distance(records, records)):
            cross_doc_ranking = [
                (distance, key)
                for distance, key in ranking
                if doc_ids[key[1]] != doc_ids[record["id"]]
            ]
            outcomes += validate_approximate_hits(
                [hit | {"id": hit["neighbour_id"]} for hit in hits[name, record["id"]]],
                cross_doc_ranking,
            )
    assert len(outcomes) == len(rows)
    assert_pass_rate(outcomes)


def check_recall_curve(rows: Rows, data_dir: str) -> None:
    curve = sorted(rows, key=lambda row: row["margin"])
    query_count = len(filter_valid_vectors(read_table_rows(data_dir, "query_vectors")))
    assert [row["search_count"] for row in curve] == (
        [query_count] * 5 if query_count else []
    )
    for metric in ("recall", "scored_share"):
        values = [round(row[metric], 9) for row in curve]
        assert values == sorted(values) and all(0 < value <= 1 for value in values)
    assert all(row["recall"] >= 0.95 for row in curve[-1:])


def check_converged_cells(rows: Rows, data_dir: str) -> None:
    records = [
        record
        for record in filter_valid_vectors(read_table_rows(data_dir, "stored_records"))
        if any(record["embedding"])
    ]
    assignments = {(row["collection_name"], row["id"]): row for row in rows}
    assert len(rows) == len(records)
    if not records:
        return
    rows = [assignments[record["collection_name"], record["id"]] for record in records]
    vectors = normalize_vectors([record["embedding"] for record in records])
    cell_ids, labels = np.unique([row["cell"] for row in rows], return_inverse=True)
    assert (
        min(16, len(np.unique(vectors.round(5), axis=0)))
        <= len(cell_ids)
        <= max(16, len(records) ** 0.5)
    )
    assert len({(tuple(vector), cell) for vector, cell in zip(vectors, labels)}) == len(
        np.unique(vectors, axis=0)
    )
    centroid_distances = (
        1
        - vectors
        @ normalize_vectors(
            [vectors[labels == cell].sum(axis=0) for cell in range(len(cell_ids))]
        ).T
    )
    assigned_distances = centroid_distances[np.arange(len(labels)), labels]
    assert np.allclose(
        [row["distance"] for row in rows], assigned_distances, rtol=0, atol=1e-6
    )
    assert_pass_rate(
        (assigned_distances - centroid_distances.min(axis=1) <= 0.0001).tolist(), 0.98
    )


def assert_balanced(rows: Rows, records: Rows) -> None:
    """Assert that each collection's cell count is within bounds and that its cells are balanced and converged."""
    assignments = group_rows(rows, "collection_name", "id")
    converged = []
    assert len(rows) == len(records)
    for (name,), members in group_rows(records, "collection_name").items():
        member_rows = [assignments[name, member["id"]][0] for member in members]
        vectors = normalize_vectors([member["embedding"] for member in members])
        cell_ids, labels = np.unique(
            [row["cell"] for row in member_rows], return_inverse=True
        )
        distinct_count = len(np.unique(vectors[vectors.any(axis=1)].round(5), axis=0))
        assert (
            min(np.ceil(len(member_rows) ** 0.5 / 4), distinct_count)
            <= len(cell_ids)
            <= np.ceil(len(member_rows) ** 0.5)
        )
        clusters = [vectors[labels == cell] for cell in range(len(cell_ids))]
        assert max(len(np.unique(cluster, axis=0)) for cluster in clusters) <= 4 * len(
            member_rows
        ) / len(cell_ids)
        centroid_distances = (
            1
            - vectors
            @ normalize_vectors([cluster.sum(axis=0) for cluster in clusters]).T
        )
        assigned_distances = centroid_distances[np.arange(len(labels)), labels]
        assert np.allclose(
            [row["distance"] for row in member_rows],
            assigned_distances,
            rtol=0,
            atol=1e-6,
        )
        converged += (
            assigned_distances - centroid_distances.min(axis=1) <= 0.0001
        ).tolist()
    assert_pass_rate(converged, 0.98)


def check_rebalanced_cells(rows: Rows, data_dir: str) -> None:
    chunks = run_sql(
        f"WITH {loading_sql.CHUNK_TABLE_LOAD_CTE} SELECT id, embedding FROM new_records",
        data_dir,
    )
    loaded_records = run_sql(loading_sql.RECORDS_AFTER_LOADS_SQL, data_dir)
    versions_by_key = group_rows(
        loaded_records
        + [row | {"collection_name": DEFAULT_COLLECTION} for row in chunks],
        *RECORD_KEY,
    )
    assert_balanced(
        rows,
        filter_valid_vectors([versions[-1] for versions in versions_by_key.values()]),
    )


def check_listed_hits(answers: Rows, questions: Rows, records: Rows, name: str) -> None:
    outcomes = []
    for answer, ranking in zip(
        answers, rank_by_distance(questions, filter_valid_vectors(records)), strict=True
    ):
        assert answer["hit_count"] == len(answer["hits"])
        outcomes += validate_approximate_hits(
            [hit | {"collection_name": name} for hit in answer["hits"]], ranking
        )
    assert_pass_rate(outcomes)


def check_served_calls(rows: Rows, data_dir: str) -> None:
    columns = ["call_id", "error", "query_text"]
    files = read_table_rows(data_dir, "pdf_files")
    calls = run_sql(search_sql.TOOL_CALL_ANSWERS_SQL, data_dir)
    assert_same_rows(
        [select_fields(row, *columns) for row in rows],
        [select_fields(call, *columns) for call in calls],
    )
    stored_records = group_rows(
        read_table_rows(data_dir, "stored_records"), "collection_name"
    )[
        DEFAULT_COLLECTION,
    ]
    records = {record["id"]: record for record in stored_records} | build_file_records(
        data_dir, files
    )
    records |= build_file_records(
        data_dir, get_latest_versions(files + read_table_rows(data_dir, "pdf_arrivals"))
    )
    successful_calls = [row for row in rows if row["error"] is None]
    assert all(row["hits"] is None for row in rows if row["error"])
    assert all(
        hit["text_chunk"] == records[hit["id"]]["text_chunk"]
        for row in successful_calls
        for hit in row["hits"]
    )
    check_listed_hits(
        successful_calls,
        embedded(data_dir, successful_calls, "query_text"),
        list(records.values()),
        DEFAULT_COLLECTION,
    )


def check_served_questions(rows: Rows, data_dir: str) -> None:
    collections = group_rows(
        run_sql(streams_sql.RECORDS_AFTER_STREAM_SQL, data_dir), "collection_name"
    )
    answers = {row["query_id"]: row for row in rows}
    assert len(rows) == len(load_embedded_questions(data_dir))
    for (name,), questions in group_rows(
        load_embedded_questions(data_dir), "collection_name"
    ).items():
        collection_answers = [answers[question["query_id"]] for question in questions]
        assert {
            (row["collection_name"], row["record_count"]) for row in collection_answers
        } == {
            (name, len(collections[name,]))
        }
        check_listed_hits(collection_answers, questions, collections[name,], name)


def check_themes_of_small_collections(rows: Rows, data_dir: str) -> None:
    """Expect exact results: a search probes cells until it has enough candidates, so small collections get full recall."""
    assert_same_rows(rows, run_sql(upkeep_sql.PAPER_THEMES_SQL, data_dir))


def check_document_parts(rows: Rows, data_dir: str) -> None:
    parts_by_doc = group_rows(
        sorted(rows, key=lambda row: row["part"]), "collection_name", "doc_id"
    )
    for paper in run_sql(upkeep_sql.REBUILT_PAPERS_SQL, data_dir):
        parts = parts_by_doc.pop((paper["collection_name"], paper["doc_id"]))
        assert (
            " ".join(part["text"] for part in parts if part["text"])
            == paper["full_text"]
        )
        assert sum(part["chunk_count"] for part in parts) == paper["chunk_count"]
    assert not parts_by_doc


def check_quantized_search(rows: Rows, data_dir: str) -> None:
    queries = filter_valid_vectors(read_table_rows(data_dir, "query_vectors"))
    hits = group_rows(rows, "vector_id")
    for query, ranking in zip(
        queries,
        rank_by_distance(
            queries, filter_valid_vectors(read_table_rows(data_dir, "stored_records"))
        ),
    ):
        true_distance = {key: distance for distance, key in ranking}
        query_hits = sorted(
            hits.pop((query["vector_id"],), []), key=lambda hit: hit["rank"]
        )
        estimates = [
            (hit["estimated_distance"], (hit["collection_name"], hit["id"]))
            for hit in query_hits
        ]
        assert [hit["rank"] for hit in query_hits] == list(
            range(1, min(10, len(ranking)) + 1)
        )
        assert estimates == sorted(set(estimates))
        assert all(
            abs(estimate - true_distance[key]) <= 0.01 for estimate, key in estimates
        )
        assert all(
            true_distance[key] <= ranking[len(query_hits) - 1][0] + 0.02
            for _, key in estimates
        )
    assert not hits


def check_distance_quantiles(rows: Rows, data_dir: str) -> None:
    queries = filter_valid_vectors(read_table_rows(data_dir, "query_vectors"))
    records = filter_valid_vectors(read_table_rows(data_dir, "stored_records"))
    distances_by_query = dict(
        zip(
            [query["vector_id"] for query in queries],
            cosine_distance_matrix(queries, records),
        )
    )
    assert sorted(row["vector_id"] for row in rows) == sorted(
        distances_by_query if records else []
    )
    for row in rows:
        distances = distances_by_query[row["vector_id"]]
        assert (
            row["record_count"] == len(records)
            and row["p01"] <= row["p10"] <= row["p50"]
        )
        for column, quantile in dict(p01=0.01, p10=0.1, p50=0.5).items():
            assert (distances < row[column] - 1e-5).mean() <= quantile + 0.002
            assert (distances <= row[column] + 1e-5).mean() >= quantile - 0.002


def check_reduced_vectors(rows: Rows, data_dir: str) -> None:
    records = filter_valid_vectors(read_table_rows(data_dir, "stored_records"))
    rows_by_key = group_rows(rows, "collection_name", "id")
    assert len(rows) == len(records)
    rows = [
        rows_by_key[record["collection_name"], record["id"]][0] for record in records
    ]
    vectors = normalize_vectors([record["embedding"] for record in records])
    reduced = np.array([row["reduced"] for row in rows]).reshape(len(rows), 64)
    assert np.allclose(
        [row["retained"] for row in rows], (reduced**2).sum(axis=1), atol=1e-6
    )
    assert np.isclose(
        (reduced**2).sum(), np.linalg.eigvalsh(vectors.T @ vectors)[-64:].sum()
    )
    reduced_distances, original_distances = (
        np.linalg.norm(np.diff(points, axis=0), axis=1) for points in (reduced, vectors)
    )
    assert (reduced_distances <= original_distances + 1e-6).all()


def area_under_roc(scores: np.ndarray, relevant: np.ndarray) -> float:
    return (np.sign(scores[relevant][:, None] - scores[~relevant]).mean() + 1) / 2


def check_relevance_scores(rows: Rows, data_dir: str) -> None:
    labels = [
        label
        for label in read_table_rows(data_dir, "relevance_labels")
        if label["grade"] is not None
    ]
    labels_by_pair = group_rows(labels, "query_id", "record_id")
    expected = [
        pair
        | {
            "relevant": any(
                label["grade"] > 0
                for label in labels_by_pair[pair["query_id"], pair["record_id"]]
            )
        }
        for pair in run_sql(vectors_sql.LABELLED_DISTANCES_SQL, data_dir)
        if pair["distance"] is not None
        and (pair["query_id"], pair["record_id"]) in labels_by_pair
    ]
    assert_same_rows(
        [
            select_fields(row, "query_id", "record_id", "distance", "relevant")
            for row in rows
        ],
        expected,
    )
    columns = ["distance", "relevant", "probability"]
    distance, relevant, probability = (
        np.array([row[column] for row in rows]) for column in columns
    )
    assert ((0 <= probability) & (probability <= 1)).all()
    if len(rows) >= 200:
        assert (
            area_under_roc(probability, relevant)
            >= area_under_roc(-distance, relevant) - 0.05
        )
        param_grid = [
            (midpoint, slope)
            for midpoint in np.arange(0, 1.5, 0.01)
            for slope in np.arange(0, 40, 0.5)
        ]
        best_brier_score = min(
            ((1 / (1 + np.exp(slope * (distance - midpoint))) - relevant) ** 2).mean()
            for midpoint, slope in param_grid
        )
        assert ((probability - relevant) ** 2).mean() <= best_brier_score + 0.02
