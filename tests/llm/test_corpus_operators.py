"""Near-duplicates, mixing, sharding, token files, neighbours and model scores against plain Python."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martsmith.llm import queries
from martsmith.llm.language_model import score_documents
from martsmith.llm.mixing import mix_sources, share_by_weight, take_mix
from martsmith.llm.neighbours import nearest_vectors
from martsmith.llm.queries import document_model_scores
from martsmith.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards
from martsmith.llm.simhash import drop_near_duplicates, fingerprint, links_between, near_duplicate_groups
from martsmith.llm.token_files import Encoder, WaveletMatrix, count_tokens, find_token, read_token_files, tokens_at, write_token_files
from martsmith.runtime import run_folder

ODD = [(None, None, None), (1, "", "b"), (2, "a b", "a"), (2, "a b", "a"), (3, "x\ty\x0bz é 😀", None)]


def odd_documents(spark, *more):
    """Documents with NULLs, repeats and columns named like results."""
    rows = spark.createDataFrame([*ODD, *more], "doc_id long, text string, source string")
    return rows.withColumn("size", F.lit("s")).withColumn("shard", F.lit("t")).withColumn("fingerprint", F.lit("f"))


def plain_groups(values, radius):
    """Smallest index of each value's component."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    own = np.arange(len(values))
    while True:
        new = np.where(near, own[None, :], len(values)).min(axis=1)
        if (new == own).all():
            return own
        own = new


def test_tiles_link_what_all_pairs_link():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 62, 40)
    values = np.unique(np.concatenate([centres ^ (1 << rng.integers(0, 62, 40)) ^ (1 << rng.integers(0, 62, 40)) for _ in range(30)]))
    left, right = values[::2], values[1::2]
    links = links_between(left, None, 2) + links_between(right, None, 2) + links_between(left, right, 2)
    place = {int(v): i for i, v in enumerate(values)}
    own = np.arange(len(values))
    for _ in range(len(values)):
        before = own.copy()
        for a, b in links:
            own[place[a]] = own[place[b]] = min(own[place[a]], own[place[b]])
        if (own == before).all():
            break
    assert (own == plain_groups(values, 2)).all()
    assert len(links) < 3 * len(values)


def test_near_duplicate_groups(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = sorted((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect())
    ids, prints = np.array([f[0] for f in found]), np.array([f[1] for f in found])
    assert [f[2] for f in found] == ids[plain_groups(prints, 2)].tolist()
    assert drop_near_duplicates(docs).count() == len({f[2] for f in found})


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark, (None, "only without id here", "c"))
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicate_groups(docs).collect()}
    assert near_duplicate_groups(docs).count() == 6
    assert groups[None, 0] == 1 and groups[1, 0] == 1  # no words: one group, named by its only id
    assert groups[None, fingerprint("only without id here")] is None
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 4
    assert near_duplicate_groups(docs.limit(0)).count() == 0 and drop_near_duplicates(docs.limit(0)).count() == 0
    assert fingerprint("A b\x0bC") == fingerprint("a B c") and fingerprint("word " * 100_000) == fingerprint("word word word")


def test_shares_stop_at_the_limit():
    assert share_by_weight([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    shares = share_by_weight([10, 100, 100, 0], [5, 2, 1, 5])
    assert shares == pytest.approx([30, 120, 60, 0]) and sum(shares) == pytest.approx(210)


def test_mix_comes_near_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", (F.col("doc_id") % 4).cast("string").alias("source"))
    rows = mix_sources(docs).collect()
    assert rows and Counter(map(tuple, rows)) == Counter(map(tuple, mix_sources(docs.repartition(3)).collect()))
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 3 and r.size == len(r.text.encode().split())
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, rel=0.01)


def test_mix_with_one_very_long_document_per_source(spark):
    rows = [(s * 1000 + i, "w " * (2000 if i == 500 else 8), f"s{s:02}") for s in range(20) for i in range(501)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target, long = defaultdict(int), {}, Counter()
    for r in mix_sources(docs, weights=(2, 8)).collect():
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        long[r.copies] += r.size == 2000
    assert sorted(set(target.values())) == pytest.approx([2400, 9600])
    for source, words in target.items():
        assert abs(taken[source] - words) <= 4
    assert long[0] and long[1] and long[2]  # no length keeps a document out for good


def test_mix_takes_heavier_documents_more_often(spark):
    rows = [(i, "w " * (20 + i % 7), "ab"[i % 2], [1.0, 2.0, 8.0, None][i // 2 % 4]) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, worth double")
    copies, words, target = defaultdict(list), Counter(), {}
    for r in mix_sources(docs, weights=(1, 3), weight="worth").collect():
        copies[r.source, r.worth].append(r.copies)
        words[r.source] += r.copies * r.size
        target[r.source] = r.target
    for source, wanted in target.items():
        assert words[source] == pytest.approx(wanted, rel=0.002)
        mean = {w: np.mean(copies[source, w]) for w in (1.0, 2.0, 8.0, None)}
        factor = {"a": 1 / 6, "b": 3 / 4}[source]  # min(3, factor * weight) is 1/2 and 3/2 on average
        assert mean == pytest.approx({w: min(3, factor * (w or 1)) for w in mean}, abs=0.06)
    assert take_mix(docs, weight="worth").columns == docs.columns


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    mixed = mix_sources(docs)
    assert mixed.count() == 5 and {r.doc_id: r.size for r in mixed.collect()} == {None: 0, 1: 0, 2: 2, 3: 5}
    assert take_mix(docs).columns == docs.columns
    assert take_mix(docs).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0)).count() == 0


def test_hypergeometric_draws():
    rng = np.random.default_rng(2)
    drawn = [draw_hypergeometric(rng, 30, 50, 20) for _ in range(20_000)]
    chances = np.bincount(drawn, minlength=21) / len(drawn)
    exact = [math.comb(30, k) * math.comb(50, 20 - k) / math.comb(80, 20) for k in range(21)]
    assert np.abs(chances - exact).max() < 0.012
    assert draw_hypergeometric(rng, 10**12, 10**12, 10**6) == pytest.approx(5 * 10**5, rel=0.02)
    matrix = np.array(communication_matrix([7, 0, 1, 1000, 35], 8, seed=1))
    assert matrix.sum(axis=1).tolist() == [7, 0, 1, 1000, 35] and np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


def test_shards_are_exact_and_uniform(spark):
    rows = spark.range(0, 8003, 1, 5).withColumn("same", F.lit("x"))
    found = shuffle_into_shards(rows, 8, rows_per_task=300).toPandas()
    assert sorted(found["id"]) == list(range(8003))
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard))) and len(shard) in (1000, 1001)
        assert abs(shard["id"].mean() - 4001) < 5 * 8003 / math.sqrt(12 * 1000)
        assert abs(np.corrcoef(shard["id"], shard["slot"])[0, 1]) < 0.15
    docs = odd_documents(spark)
    odd = shuffle_into_shards(docs, 8)
    assert odd.count() == 5 and set(odd.columns) == set(docs.columns) | {"slot"} and odd.select("shard").distinct().count() == 5
    assert shuffle_into_shards(docs.limit(0), 8).count() == 0


def test_whole_documents_move_to_their_shards(spark, tmp_path, monkeypatch):
    texts = {1: None, 2: "", 3: "é 😀", 4: "a b", 5: "a b"}
    rows = spark.createDataFrame([(i, t, "web") for i, t in texts.items()], "doc_id long, text string, source string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    arrived = []

    def shuffled(docs, shards):
        arrived.append(shuffle_into_shards(docs, shards))
        return arrived[-1]

    monkeypatch.setattr(queries, "shuffle_into_shards", shuffled)
    found = {r.doc_id: r for r in queries.sharded_documents(spark, str(tmp_path)).collect()}
    assert {r.doc_id: (r.text, r.source, r.shard, r.slot) for r in arrived[0].collect()} == {
        i: (t, "web", found[i].shard, found[i].slot) for i, t in texts.items()
    }
    for i, text in texts.items():
        data = (text or "").encode()
        assert (found[i]["size"], found[i].text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_wavelet_matrix():
    values = np.random.default_rng(0).integers(0, 50, 3000).astype(np.uint16)
    matrix = WaveletMatrix.build(values, 6)
    assert (matrix.values() == values).all() and [matrix[i] for i in range(0, 3000, 37)] == values[::37].tolist()
    for value in range(64):
        assert matrix.count(value, 1777) == (values[:1777] == value).sum()
        assert (matrix.occurrences(value) == np.flatnonzero(values == value)).all()


@pytest.mark.parametrize("definition", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_return_every_id(spark, sf0001, definition):
    path = os.path.join(os.environ["TOKENIZER_DIR"], definition)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    texts = ["a \t\n b", "x\x1c y\x1d", "\n\n w  ", "<|endoftext|> it's", "é" * 200 + " 😀", None, ""]
    more = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(texts)] + [(None, "z"), (10_000, texts[0])], docs.schema)
    docs = docs.unionByName(more)
    files = run_folder(spark, "tokens")
    write_token_files(docs, files, path, shard_tokens=20_000)
    tokenizer = Tokenizer.from_file(path)
    want = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (0,)) for r in docs.collect())
    rows = sorted(read_token_files(spark, files).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    # Searches of the files find what a scan of all ids finds.
    every = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows])
    tokens = [0, int(every[5]), int(every[-2]), 49_000, 10**6]
    assert {r.token: r["count"] for r in count_tokens(spark, files, tokens).collect()} == {t: int((every == t).sum()) for t in tokens}
    places = [0, 7, len(every) // 2, len(every) - 1, len(every), -1]
    assert {r.place: r.token for r in tokens_at(spark, files, places).collect()} == {p: every[p] for p in places[:4]}
    for token in tokens[1:]:
        there = Counter((r.doc_id, int(p)) for r in rows for p in np.flatnonzero(np.frombuffer(r.ids, "<u4") == token))
        assert Counter(map(tuple, find_token(spark, files, token).collect())) == there


def test_new_words_are_encoded_together(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    asked, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: asked.extend(texts) or encode(texts))
    texts = [f"word{i} zyx{i} é{i}😀 \n\n it's<|endoftext|> {'q' * 70}{i}  " for i in range(50)] + ["", "a\x1cb", " x"]
    tokenizer = Tokenizer.from_file(path)
    for _ in range(2):  # the second time, words are known
        assert [i.tolist() for i in encoder.ids(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(asked) < 120  # of more than 200 new words


def test_repeated_words_are_looked_up_once():
    class Known(dict):
        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

    path, asked = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), []
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    encoder.known = Known()
    texts = ["a word, a\u00a0  word", "\u3000 word\x85 \n word. a’ \u2003  b", "", "Don't<|endoftext|>'s a word\x1f  x "] * 100
    tokenizer = Tokenizer.from_file(path)
    assert [i.tolist() for i in encoder.ids(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert asked and len(asked) == len(set(asked))


def test_token_files_of_no_documents(spark):
    files = run_folder(spark, "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), files, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert read_token_files(spark, files).count() == 0


def test_neighbours_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors[100:400] = vectors[100]  # copies
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    bad = [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32), (5150, [None] * 32), (5200, [float("inf")] * 32), (None, [1.0] * 32)]
    table = table.unionByName(spark.createDataFrame(bad, table.schema))
    found = defaultdict(list)
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    norms = np.sqrt((exact**2).sum(axis=1))
    hits = []
    assert set(found) == set(range(0, 3000, 50))
    for query, near in found.items():
        scores = (exact * exact[query]).sum(axis=1) / norms / norms[query]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:5]
        hits.append(len({i for i, _ in near} & set(best)) / 5)
        assert all(score == pytest.approx(scores[i], abs=1e-12) for i, score in near) and len(near) == 5
    assert np.mean(hits) >= 0.9
    assert [i for i, _ in found[150]] == [100, 101, 102, 103, 104]
    assert nearest_vectors(table.limit(0), table).count() == 0
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 0.0, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [3.0])], table.schema)
    found = {(r.query_id, r["rank"], r.vec_id) for r in nearest_vectors(few, few).collect()}
    assert found == {(0, 1, 1), (1, 1, 0), (2, 1, 3), (3, 1, 2)}  # each length among itself


def plain_scores(docs, order, backoff=0.4):
    split = [(i, (t or "").encode().lower().split()) for i, t in docs]

    def grams(words):
        return Counter(tuple(words[a : a + k]) for k in range(1, order + 1) for a in range(len(words) - k + 1))

    totals, corpus = sum((grams(w) for _, w in split), Counter()), sum(len(w) for _, w in split)
    for doc, words in split:
        own, score = grams(words), 0.0
        for p in range(len(words)):
            for k in range(min(order, p + 1), 0, -1):
                gram = tuple(words[p - k + 1 : p + 1])
                seen = totals[gram] - own[gram]
                if k == 1:
                    score += math.log(max(seen, 0.5) / max(1, corpus - len(words)))
                elif seen:
                    score += math.log(seen / (totals[gram[:-1]] - own[gram[:-1]]))
                    break
                else:
                    score += math.log(backoff)
        yield doc, len(words), round(score, 6)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_model_scores_match_plain_python(spark, order):
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(rng.choice(list("abcdefg"), rng.integers(1, 60)))) for i in range(50)] + [(None, None), (7, ""), (8, "q"), (8, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash")).repartition(5)
    found = score_documents(docs, order=order).collect()
    assert Counter((r.doc_id, r.n_words, round(r.log_score, 6)) for r in found) == Counter(plain_scores(rows, order))
    assert all(r.score_per_word is None for r in found if not r.n_words)
    assert score_documents(docs.limit(0), order=order).count() == 0


def test_documents_are_scored_with_two_words_of_context(spark, tmp_path):
    rng = np.random.default_rng(7)
    rows = [(i, " ".join(rng.choice(list("abcd"), 30))) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_model_scores(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.n_words, round(r.log_score, 6)) for r in found) == Counter(plain_scores(rows, 3))
