"""Operators on small tables, against brute force, with nulls, repeats, ties and clashing columns."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, embeddings, language, mixing, packing, page_text, quality, sharding, simhash, token_counts
from quarry.operators.graph import connected_components

WORDS = "river stone the of and cloud paper green winter letter quiet table window under bright".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: prose, junk, copies, a null and an empty text, a repeated row, odd columns."""
    rng = random.Random(7)
    texts = [" ".join(rng.choice(WORDS) + rng.choice(["", "s", "er"]) for _ in range(rng.randint(1, 200))) for _ in range(60)]
    texts += [texts[0], texts[0] + " end", "same line here\n" * 30, "### $$$ " * 40, None, "", " \n ", "x" * 50_000]
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 3}" if i % 5 else None, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows + rows[:1], "doc_id long, text string, lang string, source string, rank long, n_words long"
    ).cache()


def components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def test_vectors_link_like_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.15).tolist() for i in range(300)]
    vectors[5] = vectors[4]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hit = unit @ unit.T >= 0.95
    np.fill_diagonal(hit, False)
    expected = components(range(len(rows)), np.argwhere(hit).tolist())
    for block in (40, 4096):
        found = embeddings.near_duplicate_vectors(table, block=block).collect()
        assert len(found) == len(rows)
        for r in found:
            links = int(hit[r.vec_id].sum()) if r.vec_id < len(vectors) else 0
            assert (r.n_links, r.component_id, r.kept) == (links, expected[r.vec_id], expected[r.vec_id] == r.vec_id)
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_without_an_id_link_others(spark):
    rows = [(None, [1.0, 0.0]), (7, [1.0, 0.01]), (5, [1.0, 0.02]), (None, [0.0, 1.0]), (9, [-1.0, 0.0]), (9, [-1.0, 0.01])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = embeddings.near_duplicate_vectors(table).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(None, 2, 5, False), (7, 2, 5, False), (5, 2, 5, True), (None, 0, None, True), (9, 1, 9, True), (9, 1, 9, True)],
        key=repr,
    )


def test_fingerprints_connect_the_same_in_small_and_crowded_buckets(spark):
    rng = random.Random(8)
    codes = set()
    for start in [rng.getrandbits(64) for _ in range(4)]:
        for _ in range(120):
            code = start
            for _ in range(rng.randint(0, 4)):
                code ^= 1 << rng.randrange(64)
            codes.add(code - (1 << 64) if code >> 63 else code)
    codes = sorted(codes)
    linked = [(a, b) for i, a in enumerate(codes) for b in codes[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    expected = components(codes, linked)
    table = spark.createDataFrame([(c,) for c in codes], "code long")
    for crowd in (4, 10_000):
        pairs = simhash.close_pairs(table, 2, crowd=crowd)
        found = connected_components(table.withColumnRenamed("code", "id"), pairs).collect()
        assert {r.id: r.component for r in found} == expected


def test_near_duplicates_of_documents(docs):
    found = simhash.near_duplicates(docs).collect()
    codes = {r.doc_id: r.fingerprint for r in found}
    linked = [(a, b) for a in codes for b in codes if a < b and ((codes[a] ^ codes[b]) % (1 << 64)).bit_count() <= 2]
    expected = components(codes, linked)
    assert len(found) == docs.count() and all(r.component_id == expected[r.doc_id] for r in found)
    assert expected[60] == 0 and expected[65] == expected[66] == 64
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_shards_are_full_and_few_rows_move(spark, docs):
    found = sharding.shard_documents(docs, shards=5).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {r.size for r in found if r.doc_id in (64, 65)} == {8}
    assert sharding.shard_documents(docs.limit(0)).count() == 0
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before = sharding.shard_documents(many, shards=10).select("doc_id", "shard")
    after = sharding.shard_documents(many, shards=11).select("doc_id", F.col("shard").alias("later"))
    moved = before.join(after, "doc_id").where("shard <> later").count()
    assert moved < 0.25 * 20_000  # a new shard needs 0.09; an unstable assignment would move 0.9


def measured(text):
    words = (text or "").split()
    lines = [x for x in (text or "").split("\n") if x.strip()]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_ledger_and_ablation(docs):
    ledger = quality.quality_ledger(docs).cache()
    rows = ledger.withColumn("kept", quality.passes("prose-1")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(r.text)
        assert bool(r.failures & 1) == (r.n_words < 50) and r.kept == (r.failures == 0)
    for r in quality.ablation(ledger, "prose-1").collect():
        bit = 1 << list(quality.RULES).index(r.rule)
        assert r.failed == sum(bool(x.failures & bit) for x in rows)
        assert r.failed_alone == sum(x.failures == bit for x in rows)
        assert r.kept_without == sum(x.failures | bit == bit for x in rows)


def test_sources_stay_within_one_block_of_their_weights(spark):
    weights = {"a": 5.0, "b": 3.0, "c": 1.0}
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 99).alias("text"),
        F.when(F.col("id") % 9 < 5, "a").when(F.col("id") % 9 < 8, "b").otherwise("c").alias("source"),
    )
    found = mixing.mix_sources(rows, weights, block_bytes=1000).orderBy("mix_slot", "mix_offset").collect()
    assert len(found) == 3000 and all(r.mix_release <= r.mix_slot < r.mix_deadline for r in found)
    taken = Counter()
    for slot, source in sorted({(r.mix_slot, r.source) for r in found})[:290]:
        taken[source] += 1
        for name, weight in weights.items():
            assert abs(taken[name] - (slot + 1) * weight / 9) < 1.7  # one block, and weights in whole slots


def earliest_deadline_first(quotas, period):
    """``(source, block)`` of every slot of one period, by trying all released blocks."""
    taken = dict.fromkeys(quotas, 0)
    for slot in range(period):
        due = [
            (-(-(n + 1) * period // quotas[s]), s) for s, n in taken.items() if n * period // quotas[s] <= slot
        ]
        source = min(due)[1]
        yield source, taken[source]
        taken[source] += 1


def test_one_large_source_keeps_its_share(spark):
    """One source has 90% of the weight, and 19 share the rest."""
    weights = {f"s{i:02}": 0.9 if i == 0 else 0.1 / 19 for i in range(20)}
    table = spark.createDataFrame(list(weights.items()), "key string, weight double")
    shares = mixing.slot_shares(table)
    quotas = {r.key: r.quota for r in shares.collect()}
    rows = sorted(mixing.edf_pattern(shares).collect(), key=lambda r: r["at"])
    period = rows[0].period
    assert [r["at"] for r in rows] == list(range(period))
    assert [(r.key, r.nth) for r in rows] == list(earliest_deadline_first(quotas, period))
    taken = Counter()
    for slot, row in enumerate(rows * 10, 1):
        taken[row.key] += 1
        assert all(abs(taken[s] - slot * w) < 1 for s, w in weights.items())


def test_thousands_of_sources_are_scheduled(spark):
    table = spark.range(2000).select(F.col("id").cast("string").alias("key"), (1 / (F.col("id") + 1)).alias("weight"))
    rows = mixing.edf_pattern(mixing.slot_shares(table)).collect()
    assert len({r.key for r in rows}) == 2000 and len({r["at"] for r in rows}) == rows[0].period
    assert all(r.nth * r.period // r.quota <= r["at"] < -(-(r.nth + 1) * r.period // r.quota) for r in rows)


def test_mixing_keeps_every_row(docs):
    docs = docs.withColumnsRenamed({"rank": "key", "n_words": "nth"}).withColumn("at", F.lit(1))
    found = mixing.mix_sources(docs)
    assert found.select(*docs.columns).exceptAll(docs).count() == 0 and found.count() == docs.count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_packed_pieces_rebuild_their_documents(docs):
    found = packing.pack_documents(docs, capacity=64).collect()
    lengths = Counter()
    for r in found:
        lengths[r.doc_id] += r.length
    assert len(lengths) == 68 and lengths[64] == lengths[65] == 1
    held = {}
    for r in found:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == 64 or r.piece == 0
    for pieces in held.values():
        assert [o for o, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_packing_keeps_rows_without_an_id(spark):
    large = 2**60 + 1
    table = spark.createDataFrame([(None, "a"), (large, "b"), (None, "a")], "doc_id long, text string").coalesce(1)
    found = packing.pack_documents(table, capacity=64).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 0, large]
    assert sorted(r.offset for r in found) == [0, 2, 4] and len({r.sequence_id for r in found}) == 1


def test_histogram_answers_every_limit(docs):
    lengths = [r.n_tokens for r in token_counts.token_lengths(docs).collect()]
    table = token_counts.length_histogram(token_counts.token_lengths(docs), span=7).collect()
    assert {r.n_tokens: r.n_docs for r in table} == Counter(lengths)
    for r in table:
        longer = [n for n in lengths if n >= r.n_tokens]
        assert (r.docs_at_least, r.tokens_at_least) == (len(longer), sum(longer))
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.quantile == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 5 == 0
    references = language.reference_texts(docs.where(~held_out))
    judged = docs.where(held_out).withColumn("p", language.identify_language(F.col("text"), references))
    assert judged.agg(F.avg(F.when(F.col("p.lang") == F.col("lang"), 1).otherwise(0))).first()[0] > 0.98


def test_language_of_texts_without_letters(spark, docs):
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3",), ("the river",)], "text string")
    found = odd.select(language.identify_language(F.col("text"), language.reference_texts(docs)).alias("p")).collect()
    assert [r.p.lang for r in found] == ["und", "und", "und", "en"]
    nothing = odd.select(language.identify_language(F.col("text"), []).alias("p")).collect()
    assert {(r.p.lang, r.p.score) for r in nothing} == {("und", 0.0)}


def test_conversations_and_pages_with_odd_rows(spark):
    turns = [(1, 1, "assistant", None), (1, 0, None, "hi"), (1, 0, None, "hi"), (2, None, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(table)).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns) == (3, 0, 1)
    assert chat.conversation_digests(chat.format_conversations(table.limit(0))).count() == 0
    large = 2**60 + 1
    unnamed = spark.createDataFrame([(None, 0, "user", "a"), (large, 0, "user", "b"), (None, 1, "user", "c")], table.schema)
    found = chat.conversation_digests(chat.format_conversations(unnamed.coalesce(1))).collect()
    assert {(r.conv_id, r.n_turns) for r in found} == {(None, 2), (large, 1)}
    pages = spark.createDataFrame([(1, "u", None), (1, "u", "<p>é x")], "page_id long, url string, html string")
    assert sorted((r.text, r.n_chars) for r in page_text.extract_pages(pages).collect()) == [("", 0), ("é x", 3)]
