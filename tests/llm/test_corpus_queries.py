"""Every query over a folder of small made-up tables, against plain versions, with odd rows, clashing columns and no rows."""
import base64
import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_rows import ODD_TEXTS, docs, prose
from posturelab.llm import queries

# Personal data made up for the test.
PRIVATE = "Mail jo@mail.example.org or 10.0.0.255, card 4111 1111 1111 1111, phone +1 (017) 555-7713.\nMail me.\nMail me.\n# & <b>"
TEXTS = [*ODD_TEXTS, PRIVATE, *(prose(i, 60) + f" {i}" for i in range(40))]
HTML = [None, "", "<p>é, and so on.</p>", "<p>é, and so on.</p>", "<article><p>Once, there was a river.</p></article>"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    words = docs(spark, TEXTS).select("doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").alias("n_chars"),
                                      *[F.lit("x").alias(c) for c in ("score", "kept", "spans", "place", "component_id", "predicted", "words")])
    tables = {
        "documents": words,
        "labels": words.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")),
        "pages": spark.createDataFrame([(i, f"http://a/{i}", h, "x", 1) for i, h in enumerate(HTML)], "page_id long, url string, html string, payload string, size int"),
        "embeddings": spark.createDataFrame([(i, v, "x") for i, v in enumerate([None, [1.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]])], "vec_id long, embedding array<float>, near string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{base}/full/{name}.parquet")
        table.limit(0).write.parquet(f"{base}/empty/{name}.parquet")
    return base


ROWS = {
    "simhash_near_duplicates": len(TEXTS), "toxicity_scores": len(TEXTS), "bpe_round_trip": len(TEXTS), "page_main_text": len(HTML),
    "warc_round_trip": len(HTML), "embedding_near_duplicates": 5, "personal_data_spans": len(TEXTS), "licence_notices": len(TEXTS),
    "quality_verdicts": len(TEXTS), "token_file_round_trip": len(TEXTS), "whitened_embeddings": 8,
}


@pytest.mark.parametrize("name", ROWS)
def test_one_row_for_each_and_none_for_none(spark, folders, name):
    query = getattr(queries, name)
    assert query(spark, f"{folders}/full").count() == ROWS[name]
    assert query(spark, f"{folders}/empty").count() == 0


def test_pieces_and_pipeline(spark, folders):
    pieces = queries.packed_sequences(spark, f"{folders}/full")
    assert pieces.select("doc_id").distinct().count() == len(TEXTS)
    assert queries.packed_sequences(spark, f"{folders}/empty").count() == 0
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, f"{folders}/full").select("doc_id").distinct().collect()}
    assert kept <= set(range(len(TEXTS))) and len(kept) > 20 and not {0, 1, 2, 5} & kept
    assert corpus_pipeline.run(spark, f"{folders}/empty").count() == 0


def test_archive_records(spark, folders):
    rows = {r["page_id"]: r for r in queries.warc_round_trip(spark, f"{folders}/full").collect()}
    for i, html in enumerate(HTML):
        data = (html or "").encode()
        last = max(k for k, other in enumerate(HTML) if (other or "") == (html or ""))
        assert rows[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (rows[i]["payload_bytes"], rows[i]["record_type"], rows[i]["refers_to"]) == (len(data), *(("response", None) if last == i else ("revisit", last)))


def test_personal_data_of_the_patterns(spark, folders):
    row = queries.personal_data_spans(spark, f"{folders}/full").where(F.col("doc_id") == len(ODD_TEXTS)).first()
    found = ["jo@mail.example.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (017) 555-7713"]
    spans = ",".join(f"{kind}:{PRIVATE.index(t)}:{PRIVATE.index(t) + len(t)}" for kind, t in zip(("email", "ip", "card", "phone"), found))
    assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (1, 1, 1, 1)


def test_quality_measures(spark, folders):
    for row in queries.quality_verdicts(spark, f"{folders}/full").collect():
        text = TEXTS[row["doc_id"]] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        lines = Counter(line for line in text.split("\n") if re.search(r"[^ \t-\r]", line))
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)) and row["n_dup_lines"] == sum(lines.values()) - len(lines)
        assert row["base_failed"] == (len(words) < 10 or 100 * row["n_repeat_words"] > 20 * len(words))
