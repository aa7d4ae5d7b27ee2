"""Small test tables covering edge cases. All texts, files, tool calls and corrupt data are synthetic."""

from __future__ import annotations

import random
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chunkwell.plans.inputs import PDF_FOLDER
from chunkwell.settings import DEFAULT_COLLECTION, EMBEDDING_DIM, SEARCH_TOOL

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us", "UTC")
VECTOR = pa.list_(pa.float32())
METADATA_TYPE = pa.struct(dict(doc_id=TEXT, chunk_id=NUMBER, source_path=TEXT))
TABLE_COLUMNS = {
    "pdf_files": dict(path=TEXT, modified_at=TIME, content=pa.binary()),
    "pdf_arrivals": dict(
        arrival_id=NUMBER,
        path=TEXT,
        modified_at=TIME,
        arrived_at=TIME,
        content=pa.binary(),
    ),
    "paper_texts": dict(path=TEXT, raw_text=TEXT),
    "raw_chunks": dict(row_no=NUMBER, source_path=TEXT, text_chunk=TEXT),
    "chunk_loads": dict(
        row_no=NUMBER, load_id=NUMBER, loaded_at=TIME, collection_name=TEXT
    )
    | dict(doc_id=TEXT, chunk_id=TEXT, text_chunk=TEXT, source_path=TEXT),
    "stored_records": dict(
        collection_name=TEXT,
        id=TEXT,
        embedding=VECTOR,
        text_chunk=TEXT,
        metadata=METADATA_TYPE,
    ),
    "questions": dict(
        query_id=NUMBER, asked_at=TIME, collection_name=TEXT, query_text=TEXT
    ),
    "tool_calls": dict(call_id=NUMBER, called_at=TIME, tool_name=TEXT, arguments=TEXT),
    "relevance_labels": dict(query_id=NUMBER, record_id=TEXT, grade=pa.int32()),
    "query_vectors": dict(vector_id=NUMBER, embedding=VECTOR),
    "encoder_vocab": dict(token=TEXT, weights=VECTOR),
    "documents": dict(doc_id=NUMBER, text=TEXT, source=TEXT),
    "benchmark": dict(item_id=NUMBER, text=TEXT),
}

TOPIC_VOCABULARIES = [
    "series tiempo trend season forecast lag noise signal".split(),
    "cell protein gene enzyme tissue virus célula membrane".split(),
    "star orbit galaxy comet nebula planet 測試 𝑥𝑦".split(),
]
OUT_OF_VOCAB_WORDS = [
    "the",
    "of,",
    "3.14",
    "ﬁeld",
    "e\u0301tude",
    "🔬",
    "a\u200bb",
    'say"so\\',
]
LARGEST, SMALLEST = 2**63 - 1, -(2**63)

# These paths share a stem and a hash prefix, so their derived document IDs collide.
COLLIDING_FILE_NAMES = ["twin#1309.pdf", "twin#21499.pdf"]

INVALID_VECTORS = [
    [],
    [1.0] * 128,
    [1.0] * (EMBEDDING_DIM + 1),
    *(
        [invalid] + [0.5] * (EMBEDDING_DIM - 1)
        for invalid in (None, float("nan"), float("inf"), float("-inf"))
    ),
]


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def numbered_words(count: int) -> list[str]:
    return [f"w{number}" for number in range(1, count + 1)]


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    topic_words = TOPIC_VOCABULARIES[seed % len(TOPIC_VOCABULARIES)]
    choices = (
        topic_words
        + rng.choices(topic_words, k=6)
        + [word.upper() for word in topic_words[:2]]
        + OUT_OF_VOCAB_WORDS
    )
    return rng.choices(choices, k=count)


def make_vector(seed: int, noise: float = 0.6) -> list[float]:
    """Return a coarsely quantized vector near the centroid of the topic selected by the seed."""
    centroid = np.random.default_rng(seed % len(TOPIC_VOCABULARIES)).standard_normal(
        EMBEDDING_DIM
    )
    offset = np.random.default_rng(100 + seed).standard_normal(EMBEDDING_DIM)
    return (np.round((centroid + noise * offset) * 11) / 256).tolist()


def make_pdf(
    pages: list[list[str]],
    deflate: bool = False,
    trailer: bytes = b"",
    spoiled_page: int = -1,
) -> bytes:
    """Build a minimal PDF with the given lines on each page. Page objects are stored in reverse order."""
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"",
        b"<< /Title (Not page text) >>",
    ]
    page_refs = []
    for number, lines in reversed(list(enumerate(pages))):
        stream = (
            b"0 0 9 9 re f\nBT\n"
            + b"".join(b"(%s) Tj T*\n" % _escape_pdf_string(line) for line in lines)
            + b"ET"
        )
        if deflate:
            stream = (
                b"x\x9c\xff\xff" if number == spoiled_page else zlib.compress(stream)
            )
        stream_filter = b" /Filter /FlateDecode" if deflate else b""
        objects.append(
            b"<< /Length %d%s >>\nstream\n%s\nendstream"
            % (len(stream), stream_filter, stream)
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % len(objects)
        )
        page_refs.insert(0, b"%d 0 R" % len(objects))
    objects[1] = b"<< /Type /Pages /Kids [%s] /Count %d >>" % (
        b" ".join(page_refs),
        len(page_refs),
    )
    content = b"%PDF-1.4\n"
    xref_entries = b"0000000000 65535 f \n"
    for number, body in enumerate(objects, 1):
        xref_entries += b"%010d 00000 n \n" % len(content)
        content += b"%d 0 obj\n%s\nendobj\n" % (number, body)
    footer_template = b"xref\n0 %d\n%strailer\n<< /Root 1 0 R /Info 3 0 R %s>>\nstartxref\n%d\n%%%%EOF\n"
    return content + footer_template % (
        len(objects) + 1,
        xref_entries,
        trailer,
        len(content),
    )


def make_pdf_from_words(words: list[str], **options: object) -> bytes:
    lines = [" ".join(words[start : start + 12]) for start in range(0, len(words), 12)]
    return make_pdf(
        [lines[start : start + 30] for start in range(0, len(lines), 30)], **options
    )


def _escape_pdf_string(line: str) -> bytes:
    encoded = line.encode("cp1252", errors="replace")
    return b"".join(
        b"\\%03o" % byte if byte > 200 else b"\\" * (byte in b"()\\") + bytes([byte])
        for byte in encoded
    )


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TABLE_COLUMNS[name], row, strict=True)) for row in rows],
        pa.schema(TABLE_COLUMNS[name]),
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows)).coalesce(2)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet: a directory of two part files if it has rows, otherwise one empty file."""
    for name in TABLE_COLUMNS:
        path = output_dir / f"{name}.parquet"
        rows = tables.get(name)
        if rows:
            path.mkdir()
            for part in range(2):
                pq.write_table(
                    make_arrow_table(name, rows[part::2]), path / f"part-{part}.parquet"
                )
        else:
            pq.write_table(make_arrow_table(name, []), path)
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    texts = [
        None,
        "",
        " \u00a0\x1c\u3000\n",
        "a\u00a0b\x1fc\u2028d\u0085e",
        " x\u180ey\ufeff\t\x0bz\r\n",
        "n" * 300,
    ]
    texts += [
        "\n".join(random_words(count, count))
        for count in (1, 62, 63, 499, 500, 501, 950, 951, 1401)
    ]
    texts += [texts[-2], "loop " * 1500]
    vocabulary = [
        (word, make_vector(topic + 3 * i, 1.0))
        for topic, words in enumerate(TOPIC_VOCABULARIES)
        for i, word in enumerate(words)
    ]
    vocabulary += [
        ("up", make_vector(1)),
        ("down", [-x for x in make_vector(1)]),
        ("The", make_vector(2)),
    ]
    vocabulary += list(
        zip(["the", "of", "a", "b", "e", "say", "so"], INVALID_VECTORS, strict=True)
    )
    query_vectors = [
        None,
        *INVALID_VECTORS,
        make_vector(3),
        make_vector(3),
        [0.0] * EMBEDDING_DIM,
        [x * 1e30 for x in make_vector(4)],
    ]
    return {
        "pdf_files": _make_pdf_file_rows(),
        "pdf_arrivals": _make_pdf_arrival_rows(),
        "paper_texts": [
            (f"file:/archive/{number}.pdf", text) for number, text in enumerate(texts)
        ],
        "raw_chunks": _make_raw_chunk_rows(),
        "chunk_loads": _make_chunk_load_rows(),
        "stored_records": _make_stored_record_rows(),
        "questions": _make_question_rows(),
        "tool_calls": _make_tool_call_rows(),
        "relevance_labels": _make_relevance_label_rows(),
        "query_vectors": list(
            enumerate(
                [*query_vectors, [x * 1e-30 for x in make_vector(5)], make_vector(200)],
                -3,
            )
        ),
        "encoder_vocab": vocabulary,
        "documents": [
            (number, text, [None, "web", "a b#c"][number % 3])
            for number, text in enumerate(texts, -1)
        ],
        "benchmark": list(
            enumerate(
                ["Star ORBIT", "", None, "loop", " ".join(random_words(700, 951))]
            )
        ),
    }


def _make_pdf_file_rows() -> list[tuple]:
    valid_pdf = make_pdf_from_words(random_words(40, 1))
    files = {
        f"{count}.pdf": make_pdf_from_words(
            random_words(count, count), deflate=count % 2 == 1
        )
        for count in (1, 500, 501, 950, 951)
    }
    files |= {
        name: valid_pdf for name in ["b c.pdf", "é#1.pdf", "b%20c.pdf", "x;v.pdf"]
    }
    files |= {
        name: valid_pdf
        for name in [
            "U.PDF",
            "n.txt",
            "_h.pdf",
            ".d.pdf",
            "sub/s.pdf",
            ".pdf",
            "line.pdf\n",
        ]
    }
    files |= dict(
        zip(
            COLLIDING_FILE_NAMES,
            [
                make_pdf_from_words(random_words(600, 4)),
                make_pdf_from_words(random_words(20, 5)),
            ],
            strict=True,
        )
    )
    files |= {
        "signs.pdf": make_pdf(
            [["(a) \\101 “é”\u00a0ü", "endstream %%EOF /Encrypt"], [], ["", ") Tj"]]
        ),
        "drawing.pdf": make_pdf([[], []]),
        "null.pdf": None,
        "empty.pdf": b"",
        "html.pdf": b"<html>403</html>",
        "cut.pdf": valid_pdf[:-30],
        "locked.pdf": make_pdf_from_words(
            random_words(9, 2), trailer=b"/Encrypt 3 0 R "
        ),
        "spoiled.pdf": make_pdf_from_words(
            random_words(900, 3), deflate=True, spoiled_page=1
        ),
    }
    return [
        (PDF_FOLDER + name, timestamp_at(0), content) for name, content in files.items()
    ] + [("file:/x.pdf", timestamp_at(0), valid_pdf)]


def _make_pdf_arrival_rows() -> list[tuple]:
    versions = [
        ("new.pdf", 1, make_pdf_from_words(random_words(1000, 7))),
        ("951.pdf", 1, make_pdf_from_words(random_words(500, 951))),
        ("new.pdf", 2, make_pdf_from_words(random_words(30, 8))),
        ("new.pdf", -9000, make_pdf_from_words(random_words(1400, 9))),
        ("501.pdf", 0, make_pdf_from_words(random_words(20, 10))),
        ("501.pdf", 0, make_pdf_from_words(random_words(21, 11))),
        ("500.pdf", -1, make_pdf_from_words(random_words(5, 12))),
        ("950.pdf", 3, b""),
        ("950.pdf", 2, make_pdf_from_words(random_words(600, 13))),
        ("1.pdf", 1, None),
        ("_skipped.pdf", 1, make_pdf_from_words(random_words(5, 14))),
    ]
    rows = [
        (n, PDF_FOLDER + name, timestamp_at(hours), timestamp_at(50 + n), content)
        for n, (name, hours, content) in enumerate(versions)
    ]
    return rows + rows[:3]


def _make_raw_chunk_rows() -> list[tuple]:
    paths = ["file:/corpus/alpha.pdf"] * 4 + [
        " file:/corpus/alpha.pdf\u00a0",
        "",
        " ",
        "https://example.org",
        "a/./",
    ]
    paths += [
        "HTTP://example.org/p;q/x.pdf;v=1?dl=/1#top",
        "/corpus/.hidden",
        "a.b.",
        "..",
        "D:\\x.pdf",
        "x\ny.pdf",
    ]
    paths += [PDF_FOLDER + name for name in COLLIDING_FILE_NAMES]
    row_numbers = [SMALLEST, *range(-3, 20), *range(16_370, 16_400), 10**12, LARGEST]
    edge_case_texts = {2: None, 3: "", 4: " \n", 5: "up down", 6: "UP,up;down"}
    rows = [
        (
            row_no,
            paths[i % len(paths)],
            edge_case_texts.get(i, " ".join(random_words(12, i % 40))),
        )
        for i, row_no in enumerate(row_numbers)
    ]
    return random.Random(0).sample(rows, len(rows))


def _make_stored_record_rows() -> list[tuple]:
    rows = []

    def add_record(
        collection: str,
        doc_id: str | None,
        chunk_id: int | None,
        text: str | None,
        embedding: list,
        record_id: str = "",
    ):
        metadata = dict(
            doc_id=doc_id,
            chunk_id=chunk_id,
            source_path=[f"/{doc_id}.pdf", "", None][len(rows) % 7 // 3],
        )
        rows.append(
            (collection, record_id or f"{doc_id}:{chunk_id}", embedding, text, metadata)
        )

    def add_paper(
        collection: str, doc_id: str, chunk_ids: list[int], seed: int
    ) -> None:
        words = random_words(50 + 20 * len(chunk_ids), seed)
        for i, chunk_id in enumerate(chunk_ids):
            text = "\u00a0 ".join(words[20 * i : 20 * i + 70])
            add_record(collection, doc_id, chunk_id, text, make_vector(seed + 30 * i))

    add_paper(DEFAULT_COLLECTION, "kept", [1, 2, 3], 0)
    add_paper(DEFAULT_COLLECTION, "alpha-b8379310", [1, 2, 15, 40], 1)
    add_paper(DEFAULT_COLLECTION, "long", [-1, 0, 1, 254, 255, 256, 257, 511, 513], 2)
    add_paper(
        DEFAULT_COLLECTION, "edge", [SMALLEST, SMALLEST + 1, LARGEST - 1, LARGEST], 3
    )
    for duplicate_doc_id in ["\uff5e", "😀", "Z", "a", *"bcdefghij"]:
        add_record(
            DEFAULT_COLLECTION, duplicate_doc_id, 1, "star " * 50, make_vector(5)
        )
    add_record(DEFAULT_COLLECTION, "Z", 2, "star " * 50, make_vector(5))
    add_record(DEFAULT_COLLECTION, "a", 2, "star " * 49, make_vector(8))
    add_record(
        DEFAULT_COLLECTION,
        "long",
        255,
        "a second 255",
        make_vector(11),
        record_id="another",
    )
    add_record(
        DEFAULT_COLLECTION, "long", None, "😀" * 221, [x * 40 for x in make_vector(14)]
    )
    add_record(DEFAULT_COLLECTION, None, 1, "a" * 216 + " " + "b" * 10, make_vector(0))
    add_record(DEFAULT_COLLECTION, "zero", 1, " \u2003", [0.0] * EMBEDDING_DIM)
    add_record(
        DEFAULT_COLLECTION, "zero", 2, "star\x00\x07\u2028", [-0.0] * EMBEDDING_DIM
    )
    rows.append((DEFAULT_COLLECTION, "bare:1", make_vector(6), None, None))
    for chunk_id, invalid_vector in enumerate(INVALID_VECTORS, 1):
        add_record(DEFAULT_COLLECTION, "broken", chunk_id, "gene", invalid_vector)
        add_record("only broken", "broken", chunk_id, None, invalid_vector)
    for seed in range(14):
        add_paper("lab/../x=1", f"paper{seed}", [1, 2][: 1 + seed % 2], seed)
    for collection, text in [
        ("", "other text"),
        (" ", None),
        (DEFAULT_COLLECTION.upper(), None),
    ]:
        add_record(collection, "kept", 1, text, make_vector(9))
        add_record(collection, "alike", 1, None, [-x for x in make_vector(9)])
    return rows


def _make_chunk_load_rows() -> list[tuple]:
    stored_by_id = {
        row[1]: row
        for row in _make_stored_record_rows()
        if row[0] == DEFAULT_COLLECTION
    }
    rows = []

    def add_row(
        load_id: int,
        hours: float,
        doc_id: str | None,
        chunk_id: str | None,
        text: str | None = "comet",
        **overrides: object,
    ):
        collection = overrides.get("into", DEFAULT_COLLECTION)
        path = overrides.get("path", f"/{doc_id}.pdf")
        rows.append(
            (
                16_375 + len(rows),
                load_id,
                timestamp_at(hours),
                collection,
                doc_id,
                chunk_id,
                text,
                path,
            )
        )

    for chunk_id in [
        "003",
        "-3.7",
        ".5",
        "3.",
        "3e1",
        " 4 ",
        "+5",
        "-0.5",
        "1E-2",
        "999999999999999.5",
    ]:
        add_row(1, 9.9, " 07:x", chunk_id, f"gene {chunk_id}")
    add_row(2, 23.9, "kept", "1", stored_by_id["kept:1"][3])
    add_row(2, 24.1, "kept", "2", stored_by_id["kept:2"][3], path=None)
    add_row(2, 24.1, "broken", "4", "gene")
    add_row(2, 24.1, "bare", "1", None)
    add_row(2, 5, "", "1", "", into="brand new")
    for chunk_id in "123":
        add_row(4, 30, "long", chunk_id, "trend lag")
    add_row(3, 30, "long", "1", "star orbit")
    add_row(5, -500, "long", "1", "too late")
    add_row(5, -500, "long", "9", " ")
    add_row(6, 31, "paper3", "1", "virus", into="lab/../x=1")
    invalid_chunk_ids = [
        None,
        "",
        "NaN",
        "inf",
        "1,5",
        "2d",
        "1e40",
        "1e15",
        "3\n",
        "\t3",
        "٣",
        ".",
        "0x1",
        "1e",
        "1_0",
    ]
    for load_id, invalid_chunk_id in enumerate(invalid_chunk_ids, 10):
        add_row(load_id, 40, "spoiled", str(load_id))
        add_row(load_id, 40, "spoiled", invalid_chunk_id)
    add_row(30, 41, None, "1", into="never made")
    add_row(30, 41, None, "x", None, into="never made", path=None)
    return rows + rows[::5] + rows[:1] * 12


def _make_question_rows() -> list[tuple]:
    texts = [
        None,
        "",
        " \u3000",
        " STAR  orbit\n",
        "star orbit",
        "up down",
        "qqq",
        '¿"célula" \\ 𝑥𝑦\x01?',
        "trend",
    ]
    questions = [(None, text) for text in texts] + [(DEFAULT_COLLECTION, "gene")] * 8
    questions += [
        (collection, "star trend")
        for collection in ["lab/../x=1", "", " ", "only broken", "missing", "brand new"]
    ]
    query_ids = [SMALLEST, *range(16_372, 16_370 + len(questions)), LARGEST]
    rows = [
        (query_id, timestamp_at(i * 7 % 11), *questions[i])
        for i, query_id in enumerate(query_ids)
    ]
    return rows + rows[::4]


def _make_tool_call_rows() -> list[tuple]:
    arguments = [
        None,
        "",
        "{}",
        "null",
        "[]",
        '"gene"',
        '{"query": "gene"',
        '{"query": "gene"} x',
        "{'query': 'gene'}",
    ]
    arguments += [
        f'{{"query": {value}}}'
        for value in ["null", "42", "true", '["gene"]', "{}", "NaN", '""']
    ]
    arguments += [
        '{"query": "\\u00a0\\u001f"}',
        '{"Query": "gene"}',
        '{"query": "gene", "top_k": 5}',
    ]
    arguments += [
        '{"query": 1, "query": "star"}',
        '{"query": "star", "query": 1}',
        '{"\\u0071uery": "star"}',
    ]
    arguments += [
        ' {"query": "\\n c\\u00e9lula \\ud835\\udc65\\""}\n',
        *['{"query": "gene"}'] * 9,
    ]
    calls = [(SEARCH_TOOL, text) for text in arguments] + [
        (name, "{") for name in [None, SEARCH_TOOL + " ", "other"]
    ]
    rows = [
        (call_id, timestamp_at(call_id), *call) for call_id, call in enumerate(calls)
    ]
    return rows + rows[::6]


def _make_relevance_label_rows() -> list[tuple]:
    rng = random.Random(1)
    record_ids = sorted({row[1] for row in _make_stored_record_rows()}) + ["not stored"]
    query_ids = sorted({row[0] for row in _make_question_rows()}) + [404]
    rows = [
        (query_id, rng.choice(record_ids), rng.choice([None, 0, 0, 1, 2]))
        for query_id in query_ids * 6
    ]
    return (
        rows
        + rows[:9]
        + [
            (query_ids[3], record_id, 1 + i % 2)
            for i, record_id in enumerate(record_ids)
        ]
    )
