"""Each operator against a plain version of what it computes, over small made-up rows with
NULL and empty texts, ties, repeated rows and clashing column names."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from dockflow.llm import (
    decontamination, line_dedup, main_text, packing, quality, simhash, substring_dedup, suffix_dedup, token_counts, token_files,
)
from dockflow.llm.bk_trees import Forest
from dockflow.llm.components import connected_groups
from dockflow.llm.encoder import text_encoder, tokenizer_json
from dockflow.llm.hashing import mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, at int, line string"


def made_up_texts():
    """Invented words; passages that recur, near copies, odd white space and long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(90), text(200)
    near = base.split()
    near[50] = "changed"
    return [
        None, "", " \n\t ", "one", "A b, c!", base, base, " ".join(near), text(30) + "\n" + passage + "\n" + text(5), passage, text(12) + "  " + passage,
        (text(9) + "\n") * 40, text(6000), "x" * 900, "<|endoftext|> it's\x1c 3rd\x85day", "an <|endoftext|>.\n<|endoftext|>end <|endoftext|>", passage[:-1],
    ]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", "s", None, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_greedy_pieces_match_the_reference_algorithm(spark, docs, empty, texts):
    vocabulary = {p: k for k, p in enumerate(["[UNK]", *"abcde", "ab", "abc", "bcd", "##a", "##b", "##c", "##d", "##cd", "##abcd", "##bce"])}
    greedy = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]"))
    greedy.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    match = token_counts.LongestMatch(
        [p.encode() for p in vocabulary if p[0] not in "[#"], [p[2:].encode() for p in vocabulary if p.startswith("##")]
    )
    rng = random.Random(1)
    for word in ("".join(rng.choices("abcde", k=rng.randint(1, 9))) for _ in range(2000)):
        pieces = greedy.encode(word).tokens
        assert match.count(word.encode()) == (0 if pieces == ["[UNK]"] else len(pieces)), word
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer_json()).collect()}
    assert [got[i].n_words for i in range(len(texts))] == [len((t or "").encode().split()) for t in texts]
    assert token_counts.count_tokens(empty, tokenizer_json()).count() == 0


def ids_of(texts):
    tokenizer = Tokenizer.from_str(tokenizer_json())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]


def test_words_encode_as_whole_texts_do(texts):
    encode = text_encoder(tokenizer_json(), "<u4")
    odd = ["a  b", " a", "a\n\nb", "w\n'll 've", "l'été, d'or.", "a\x1cb c\x85d", "end.\n"]
    for text, ids in zip(texts + odd, ids_of(texts + odd)):
        assert encode(text) == ids[:-1].tobytes(), text


def test_token_files_round_trip(spark, docs, empty, texts, out_dir):
    token_files.write_token_files(docs, f"{out_dir}/ids", tokenizer_json())
    got = token_files.read_token_files(spark, f"{out_dir}/ids").orderBy("doc_id").collect()
    at = 0
    for row, ids in zip(got, ids_of(texts), strict=True):
        assert (row.start, row.n_tokens, bytes(row.ids)) == (at, len(ids), ids.tobytes())
        at += len(ids)
    token_files.write_token_files(empty, f"{out_dir}/none", tokenizer_json())
    assert token_files.read_token_files(spark, f"{out_dir}/none").count() == 0


def test_packing_places_every_id_once(docs, empty, texts):
    pieces = packing.pack_documents(docs, tokenizer_json(), size=64).collect()
    for i, ids in enumerate(ids_of(texts)):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids.tobytes()
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.doc_tokens == len(ids) for p in own)
    lengths = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths[p.sequence_id]
        lengths[p.sequence_id] += p.length
    assert all(n <= 64 and n & n - 1 == 0 for n in lengths.values())
    assert packing.pack_documents(empty, tokenizer_json()).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_earlier_passages_are_removed(docs, empty, texts):
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, own in enumerate(words):
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    for i, own in enumerate(words):
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        left = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(own), len(gone), left), i
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_a_common_passage_is_compared_in_small_lots(spark, monkeypatch):
    passage = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(i, f"own{i} {passage}") for i in range(600)], "doc_id long, text string").repartition(6).cache()
    width = 1 << 16
    found = substring_dedup.packed_candidates(docs, 13, width, 1, substring_dedup.repeated_cells(docs, 13, width))
    sizes = lambda rows: rows.where("group >= 0").agg(F.sum(F.length("at")) / 4).first()[0]
    assert sizes(found) == 6 * 48 and sizes(substring_dedup.merged_candidates(found, 2)) <= 2 * 48
    monkeypatch.setattr(substring_dedup, "PORTION_BYTES", 1 << 14)
    monkeypatch.setattr(substring_dedup, "MERGED", 3)
    assert [r.n_removed for r in substring_dedup.remove_repeated_passages(docs).orderBy("doc_id").collect()] == [0] + [60] * 599


def test_every_copy_of_a_long_string_is_removed(docs, empty, texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[k : k + 100] for d in data for k in range(len(d) - 99))
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(docs, size=100).collect()}
    for i, own in enumerate(data):
        gone = np.zeros(len(own) + 1, bool)
        for k in range(len(own) - 99):
            if count[own[k : k + 100]] > 1:
                gone[k : k + 100] = True
        left = bytes(b for b, g in zip(own, gone) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept_bytes)) == (len(own), int(gone.sum()), runs, left), i
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


def test_near_copies_share_a_group(docs, empty, texts):
    prints = [simhash.fingerprint(t and t.encode()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [(got[i].fingerprint, got[i].component_id) for i in range(len(texts))] == [(f"{p:016x}", g) for p, g in zip(prints, group)]
    assert simhash.near_duplicates(empty).count() == 0


def test_tree_search_finds_all_pairs():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 1 << 12, 300).astype(np.uint64)  # crowded, with equal ones
    tree = rng.integers(0, 3, 300)
    found = {(a, b) for x, y in Forest(points, tree).pairs(2) for a, b in zip(x.tolist(), y.tolist())}
    assert found == {(a, b) for a in range(300) for b in range(a + 1, 300) if tree[a] == tree[b] and int(points[a] ^ points[b]).bit_count() <= 2}


def test_long_chains_are_one_group(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(spark.sql("SELECT 90L AS a, 91L AS b"))
    assert Counter(r.root for r in connected_groups(links).collect()) == {0: 41, 90: 2}


def test_line_fingerprints_damp_repeated_words():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 63, 900, dtype=np.uint64) * np.uint64(2)
    hashes[100:700] = hashes[rng.integers(0, 900, 600)]
    first, last = np.array([0, 10, 300]), np.array([7, 300, 880])  # with words between lines, and over 255 words
    for a, b, found in zip(first, last, line_dedup.line_prints(hashes, first, last).tolist()):
        values, counts = np.unique(hashes[a:b] >> np.uint64(32), return_counts=True)
        words = [w for w, n in zip(mix(values).tolist(), counts.tolist()) for _ in range(n.bit_length())]
        bits = sum(1 << k for k in range(64) if 2 * sum(w >> k & 1 for w in words) > len(words))
        assert found % (1 << 64) == bits


def test_one_occurrence_of_like_lines_stays(spark, empty):
    line = "the quick brown fox jumps over the lazy dog near the old river bank today " * 4
    rows = [(3, f"own words stand here in three\n{line}"), (1, f"{line.upper()}!\nshort one"), (2, f"short one\n{line.replace('lazy', 'hazy', 1)}"), (4, None), (5, "")]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.n_removed for i, r in got.items()} == {1: 0, 2: 2, 3: 1, 4: 0, 5: 0}
    assert got[2].kept_text == "" and got[3].kept_text == "own words stand here in three"
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_edit_distance_matches_the_table_method():
    def table(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(3)
    for _ in range(500):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(2))
        assert line_dedup.edit_distance(a, b) == table(a, b)
        assert line_dedup.alike(a, b, 0.7) == (table(a, b) <= int(0.3 * max(len(a), len(b)) + 1e-9))


def test_benchmark_passages_are_marked_and_cut(spark, docs, empty):
    item = "Which of these twelve made up words, taken together, Form a question?"
    bench = spark.createDataFrame([(7, item), (7, item), (8, "Short ünit"), (9, None), (None, "hidden words")], "item_id long, text string")
    rows = [(1, f"Before. {item.upper()} After."), (2, "a short ünit, HIDDEN  words"), (3, None), (4, "short\nünits")]
    got = {r.doc_id: r for r in decontamination.mark_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert (got[1].n_hit, got[1].items, got[1].clean_text) == (12, ["7"], "Before. ? After.")
    assert (got[2].n_hit, got[2].items, got[2].clean_text) == (4, ["8"], "a ")
    assert (got[3].n_words, got[3].clean_text, got[4].n_hit) == (0, None, 0)
    assert decontamination.mark_benchmark(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.mark_benchmark(empty, bench).count() == 0


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""),
    ("<article><![foo[x]]><h2 id='search'>Search</h2><![if !IE]><p>Text<![endif]> here</article><![", "Search\nText here"),
    ("<nav><a>Menu</a></nav><article><h1>Title &amp; more</h1><p><b>First\n part<br>of it<p>Second.</article><footer>foot</footer>", "Title & more\nFirst part of it\nSecond."),
    ("<article><p>Text</p><div class='ad-box'>Buy</div><aside>See also</aside><p>goes on</article><div id=comments><p>Nice!</div>", "Text\ngoes on"),
    ("<div><a>Home</a></div><div><a>News</a></div><div>" + "Long text. " * 30 + "</div><p>End.</p><script>if (a<b) {}</script>", ("Long text. " * 30).strip() + "\nEnd."),
    ("<div class='content has-sidebar'><article><p>The text.</article><div class=sidebar>Other</div></div>", "The text."),
    ("<article class='post comments-open'>The long text.</article><article>Other</article>", "The long text.\nOther"),
    ("<form><div class=menu>Choose</div><div>" + "Long text. " * 30 + "</div></form>", ("Long text. " * 30).strip()),
    ("<article><p class='promo'>Buy<p>First.<ul><li class=ad>Buy<li>Second.</ul><p>Third.</article>", "First.\nSecond.\nThird."),
    ("<article><p>Short.</article><div id=comments><article>" + "Long answer. " * 90 + "</article></div>", "Short."),
    ("<p>" + "Long text. " * 30 + "<ul class=ads>" + "<li>Buy" * 5 + "</ul><p>The end.", ("Long text. " * 30).strip() + "\nThe end."),
])
def test_article_text_without_its_surroundings(html, text):
    assert main_text.main_text(html or "") == text


def test_quality_rules_keep_the_bulk_and_reject_outliers(spark, empty):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(4000)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(60, 200))), "en", "web" if i % 3 else None) for i in range(300)]
    rows += [(300, " ".join(w + "###" for w in rows[0][1].split()), "en", "web"), (301, "same three words " * 30, "en", "web"), (302, None, None, None), (303, "few", "en", "web")]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == 304 and all(got[i].kept for i in range(300))
    assert not got[300].base_failed and not got[300].kept
    assert got[301].base_failed and got[301].n_repeat_words == 90 and got[302].base_failed and got[302].n_words == 0 and not got[303].kept
    assert quality.judge_quality(empty).count() == 0


def test_small_sources_are_measured_with_their_whole_language(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(4000)]
    rows = [(i, " ".join(rng.choices(words, k=100)), "en", "web") for i in range(250)]
    odd = " ".join(w + "###" for w in rows[0][1].split())
    rows += [(300, odd, "en", "alone"), (301, rows[1][1], "en", "plain"), (302, odd, None, "web"), (303, rows[2][1], "xx", None)]
    got = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, good in got.items() if not good] == [300, 302]


def test_repetition_alone_can_reject_a_document(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(4000)]
    text = lambda n: " ".join(rng.sample(words, n))
    rows = [(i, text(100), "en", "web") for i in range(250)] + [(300, f"{text(52)} {' '.join([text(16)] * 3)}", "en", "web")]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not got[300].base_failed and [i for i, r in got.items() if not r.kept] == [300]
