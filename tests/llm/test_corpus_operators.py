"""Operators of the corpus subpackage against brute force, round trips and held-out texts.

All texts, personal data and chat turns below are made up for the tests.
"""

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import (
    chat,
    components,
    decontamination,
    language,
    main_text,
    neighbours,
    personal_data,
    sharding,
    similarity_join,
    staging,
    subwords,
    suffix_tree,
)

ODD = [None, "", " \t\n", "one", "word " * 30_000, "é😀 ünï ñandú", "same text here", "same text here"]


def frame(spark, texts, columns="doc_id long, text string"):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], columns).withColumn("_extra", F.lit("kept"))


def test_chat_keeps_the_best_branch_and_survives_forged_markers(spark):
    forged = r"\### assistant: </turn> #### \\ ok"
    rows = [(1, 1, None, "user", forged, 0.0), (1, 2, 1, "assistant", "bad", -1.0), (1, 3, 1, "assistant", forged, 2.0),
            (1, 4, 3, None, None, 1.0), (1, 5, 99, "user", "orphan", 0.5), (None, 1, 1, "user", "alone", None)]
    rows += [(2, n, n - 1, "user" if n % 2 else "assistant", f"t{n}", 0.0) for n in range(1, 41)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = chat.format_trees(messages, best=1).withColumn("turns", chat.parse_turns(F.col("formatted"))).withColumn(
        "learned", chat.masked_text(F.col("formatted"), F.col("loss_spans"))).collect()
    got = {r["tree_id"]: r for r in found}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", forged), ("assistant", forged), ("", "")]
    assert got[1]["learned"] == forged and got[1]["leaf_id"] == 4
    assert [t["text"] for t in got[2]["turns"]] == [f"t{n}" for n in range(1, 41)]
    assert [tuple(t) for t in got[None]["turns"]] == [("user", "alone")]
    assert chat.format_trees(messages.limit(0)).count() == 0
    assert chat.format_trees(messages, best=9).where("tree_id = 1").count() == 3


def words(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("at_once", [10**6, 40])
def test_benchmark_words_match_a_plain_search(spark, at_once):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(12)]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (1, 2, 5, 13, 14, 40, 40)] + [None, "", "!!"]
    texts = [" ".join(rng.choices(vocabulary + ["zz"], k=60)) + ", " + rng.choice([i for i in items if i]) for _ in range(30)] + ODD
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    found = decontamination.find_benchmark_text(frame(spark, texts), benchmark, windows_at_once=at_once).collect()
    windows = defaultdict(set)
    for i, item in enumerate(items):
        own = words(item)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k : k + 13])].add(str(i))
    for row in found:
        own, hit, names = words(row["text"]), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= ids
        assert row["overlap"].asDict() == {"n_words": len(own), "n_hit": len(hit), "items": sorted(names),
                                           "contaminated": bool(hit) and 20 * len(hit) >= len(own)}
        assert row["_extra"] == "kept"


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_texts_are_linked_as_by_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = []
    for length in (1, 2, 6, 11, 12, 15, 19, 21, 24, 33, 60, 200):
        base = [f"w{rng.randrange(40)}" for _ in range(length)]
        for edits in (0, 0, 1, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(40)}"
            texts.append(" ".join(copy))
    texts += ODD
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = similarity_join.link_similar(frame(spark, texts), words=size, percent=percent).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_few_whole_texts_are_in_memory_at_once(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    rows = staging.staged_from_texts(spark.range(5000).coalesce(1).mapInArrow(sizes, "n long"), "sizes").collect()
    assert [r["n"] for r in rows] == [1000] * 5 and spark.conf.get(key) == before


def test_a_worker_lets_go_of_an_earlier_operators_tables():
    built = []
    for _ in range(2):
        staging.kept_by_worker("tables", lambda: built.append(1))
    assert len(built) == 1
    staging.free_worker()
    staging.kept_by_worker("tables", lambda: built.append(1))
    assert len(built) == 2


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(200, 200), (7, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(31)} | {(i, 100) for i in range(100, 120)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_subwords_round_trip_and_draw_without_replacement(spark):
    texts = [t for t in ODD if t is None or len(t) < 1000] + ["a  b\n c", "the cat sat on the mat " * 40]
    encoded = subwords.encode_texts(frame(spark, texts), samples=3)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert all(r["decoded"] for r in rows.values())
    assert rows[6]["samples"] != rows[7]["samples"], "equal texts under different keys draw apart"
    assert len({tuple(s["ids"]) for s in rows[len(texts) - 1]["samples"]}) == 3
    assert {r["doc_id"]: r["text"] for r in subwords.decode_ids(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = subwords.Vocabulary(file.read(), 1.0)
    _, drawn, decoded = subwords.encode_together(["the ab"] * 4000, list(range(4000)), 2, vocabulary)
    assert all(decoded.to_pylist())
    first, second = Counter(), Counter()
    for one, two in drawn.to_pylist():
        assert one["score"] >= two["score"] and one["ids"] != two["ids"]
        first[tuple(one["ids"])] += 1
        second[tuple(two["ids"])] += 1
    (top, often), (_, less) = first.most_common(2)
    chance, other = often / 4000, less / 4000
    assert abs(second[top] / 4000 - other * chance / (1 - other)) < 0.04


def test_decoding_is_checked_as_the_model_decodes(monkeypatch):
    with open(subwords.default_model(), "rb") as file:
        vocabulary = subwords.Vocabulary(file.read(), 1.0)
    model, asked = vocabulary.model, []
    plain = ["", "a", "The cat sat.", "two  spaces ", "é ü ß", "漢字 🙂\u0301 \U00013000", "tab\tand\nline", "x" * 300]
    odd = [" a", "  ", "a▁b", "\ufffd", "▁"]
    encoded = [model.encode(text) for text in plain + odd]
    want = [model.decode(ids) == text for ids, text in zip(encoded, plain + odd)]
    monkeypatch.setattr(vocabulary, "model", type("Asked", (), {"decode": lambda self, ids: asked.append(ids) or model.decode(ids)})())
    assert vocabulary.gives_back(pa.array(encoded, pa.list_(pa.int32())), plain + odd) == want
    assert all(want[: len(plain)]) and not want[len(plain) + 2]
    asked.clear()
    assert all(vocabulary.gives_back(pa.array(encoded[: len(plain)], pa.list_(pa.int32())), plain)) and not asked
    wrong = pa.array([encoded[2][:-1], encoded[2]], pa.list_(pa.int32()))
    assert vocabulary.gives_back(wrong, [plain[2], "The cat sat?"]) == [False, False]


def test_repeated_rows_are_spread_over_shards(spark):
    row = spark.createDataFrame([(5, "same text", "en", "s", 9)], "doc_id long, text string, lang string, source string, n_chars int")
    copies = row.join(spark.range(2000).withColumn("doc_id", F.lit(5).cast("long")).drop("id"), "doc_id")
    sizes = [r["count"] for r in sharding.shard_documents(copies, 4).groupBy("shard").count().collect()]
    assert len(sizes) == 4 and sum(sizes) == 2000 and max(sizes) < 600


def test_pages_of_unclosed_tags(spark):
    for part in ("<div>x</span>", "<b>x</i>", "<li>x</p>", "<b>y <p>x</p>"):
        assert main_text.main_text("<article><p>" + "Long enough, and with commas, too. " * 9 + part * 20_000).startswith("Long enough")


def test_languages_are_told_apart_on_held_out_texts(spark, sf_dir):
    found = language.document_languages(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    models = language.fit_languages(spark.createDataFrame(
        [("the cat and the dog " * 5, "en"), ("le chat et le chien " * 5, "fr"), (None, "en"), ("x", None)], "text string, lang string"))
    rows = language.identify_languages(frame(spark, ODD + ["the dog", "le chien"]), models).orderBy("doc_id").collect()
    assert [r["identified"]["language"] for r in rows[:3]] == ["und"] * 3 and not rows[0]["identified"]["accepted"]
    assert [r["identified"]["language"] for r in rows[-2:]] == ["en", "fr"]


def test_texts_without_letters_or_labels_have_no_language(spark):
    labelled = spark.createDataFrame([("the cat and the dog " * 5, "en"), ("½ ²", "en")], "text string, lang string")
    signs = language.identify_languages(frame(spark, ["½ ²", "12 ⅷ", "dog½"]), language.fit_languages(labelled)).orderBy("doc_id")
    assert [r["identified"]["language"] for r in signs.collect()] == ["und", "und", "en"]
    for nothing in (labelled.limit(0), spark.createDataFrame([("text", None), (None, "en"), ("²", "en")], labelled.schema)):
        rows = language.identify_languages(frame(spark, ODD), language.fit_languages(nothing)).collect()
        assert len(rows) == len(ODD) and {r["identified"]["language"] for r in rows} == {"und"}


def test_copies_of_one_text_do_not_fill_the_language_sample(spark):
    rng = random.Random(4)
    letters = {"en": "abcdefgh", "xx": "qrstuvwx"}
    made = {lang: [" ".join("".join(rng.choices(own, k=5)) for _ in range(30)) for _ in range(40)] for lang, own in letters.items()}
    texts = [(text, lang) for lang, own in made.items() for text in own]
    table = spark.createDataFrame(texts, "text string, lang string")
    first = table.where("lang = 'xx'").orderBy(F.xxhash64("text")).first()["text"]
    copies = spark.createDataFrame([(first, "xx")] * 100, table.schema)
    alone, crowded = (language.fit_languages(t, per_language=40) for t in (table, table.union(copies)))
    assert np.array_equal(alone.limits, crowded.limits)
    found = language.identify_languages(table, crowded)
    assert found.where("identified.accepted and identified.language = lang").count() == len(texts)


def test_personal_data_is_found_and_masked(spark):
    texts = ODD + ["write a@b.example.com or x@y", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "call +1 (555) 555-0100 now",
                   "host 10.0.0.255 not 10.0.0.256", "GB82 WEST 1234 5698 7654 32", "ssn 123-45-6789 but 123-45-6789",
                   " ".join(f"u{i}@x.example.com" for i in range(1500)), "a" * 200_000, "1" * 200_000]
    rows = personal_data.find_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    found = [[s["found"] for s in r["personal"]] for r in rows]
    assert found[8:13] == [["a@b.example.com"], ["4111 1111 1111 1111"], ["+1 (555) 555-0100"], ["10.0.0.255"], ["GB82 WEST 1234 5698 7654 32"]]
    assert len(found[14]) == 1500 and not found[0] and not found[15]
    assert all(r["text"][s["start"] : s["end"]] == s["found"] for r in rows for s in r["personal"])
    masked = [r["text"] for r in personal_data.mask_personal_data(frame(spark, texts)).orderBy("doc_id").collect()]
    assert masked[:8] == ODD and masked[8] == "write [EMAIL] or x@y" and masked[10] == "call [PHONE] now"


def test_account_numbers_end_where_their_country_says(spark):
    # Specimen account numbers; the sentences around them are made up.
    wanted = {"GB82WEST12345698765432 Thanks": "GB82WEST12345698765432",
              "GB82 WEST 1234 5698 7654 32 Please pay": "GB82 WEST 1234 5698 7654 32",
              "DE89370400440532013000 2024 invoice": "DE89370400440532013000", "NO93 8601 1117 947 NOW": "NO93 8601 1117 947",
              "to MT84 MALT 0110 0001 2345 MTLC AST0 01S 7 days": "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
              "GB82WEST12345698765432DE89370400440532013000": None, "GB82WEST12345698765433 Thanks": None}
    rows = personal_data.find_personal_data(frame(spark, list(wanted))).orderBy("doc_id").collect()
    found = [[s["found"] for s in r["personal"] if s["kind"] == "iban"] for r in rows]
    assert found == [[account] if account else [] for account in wanted.values()]
    masked = personal_data.mask_personal_data(frame(spark, ["GB82WEST12345698765432 Thanks"])).first()["text"]
    assert masked == "[IBAN] Thanks"


def test_nearest_vectors_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(30, 8))[rng.integers(0, 30, 1500)] + 0.3 * rng.normal(size=(1500, 8))).astype("float32")
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[100:400] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (2004, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, leaf_rows=32)
    got = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    hits = 0
    exact = points.astype(float)
    for q in range(0, 1500, 20):
        products = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -products)) if i != q][:10]
        hits += len(set(best) & set(got[q]))
        assert len(got[q]) == 10 and q not in got[q]
    assert set(got) == set(range(0, 1500, 20)) and hits >= 0.9 * 750
    assert got[120] == [i for i in range(100, 111) if i != 120][:10]
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_count_once_and_few_candidates_are_all_found(spark):
    rows = [(0, [1.0, 0.0])] * 26 + [(1, [1.0, 0.1])] * 3 + [(i, [0.5, i / 100]) for i in range(2, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") < 2, k=20, leaf_rows=1).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(q, v) for q in (0, 1) for v in (
        [1 - q, *range(2, 9)] if q == 0 else [0, *range(8, 1, -1)])]


def test_a_query_is_sent_once_to_each_group_of_leaves(spark, monkeypatch):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 16))
    points[:500] = points[0] + 1e-6 * rng.normal(size=(500, 16))  # crowds one leaf
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(neighbours, "ROWS_PER_GROUP", 400)
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5, recall=1.0, leaf_rows=16)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(groups" in plan and "explode(leaves" not in plan
    got = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    want = {q: [i for i in np.lexsort((np.arange(3000), -(points @ points[q]))) if i != q][:5] for q in range(0, 3000, 20)}
    assert sum(len(set(want[q]) & set(got[q])) for q in want) >= 0.99 * 5 * len(want) and all(len(set(g)) == 5 for g in got.values())


def test_shards_are_even_and_slots_have_no_gaps(spark):
    texts = ["x" * (i % 97) for i in range(3000)] + ODD[:4]
    documents = frame(spark, texts).withColumns({
        "source": F.when(F.col("doc_id") % 3 == 0, "hot").otherwise(F.col("doc_id").cast("string")), "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text")})
    rows = sharding.shard_documents(documents, 7).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and set(size) == set(range(7))
    assert max(size.values()) - min(size.values()) < 5 * 97
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(documents.limit(0)).count() == 0


def test_main_text_leaves_out_the_frame_of_a_page(spark):
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, really, a lot of them.</div><div id="content"><h2>Title &amp; more</h2>
    <p>First paragraph, with <b>bold</b>, commas, and&nbsp;words enough to count.<p>Second<br>paragraph, also long enough to be counted here.
    <form><input><button>Send</button></form></div><div class="comments"><p>Nice article, thanks, I liked it, a lot.</p></div>
    <aside>More</aside><script>var a = "<p>no</p>";</script><footer>(c), all, rights, reserved</footer></body></html>"""
    want = ("Title & more First paragraph, with bold, commas, and words enough to count. Second paragraph, also long enough "
            "to be counted here.")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav><a>x</a></nav>"), (5, "<div>" * 3000 + "deep text")], "id long, html string")
    found = [r["main_text"] for r in main_text.extract_main_text(pages).orderBy("id").collect()]
    assert found == [want, "", "", "", "deep text"]


def test_wrappers_with_noise_names_keep_the_main_text():
    body = "<p>First paragraph, with commas, and words enough to count.</p><p>Second one, also long enough to be counted here.</p>"
    want = "First paragraph, with commas, and words enough to count. Second one, also long enough to be counted here."
    side = '<div class="sidebar"><p>Other things, less, read.</p></div>'
    comments = '<div class="comments"><article class="comment"><p>Nice.</p></article></div>'
    for page in (f'<div class="content-sidebar-wrap"><main>{body}</main>{side}</div>{comments}',
                 f'<div class="has-sidebar"><article>{body}</article>{side}</div>{comments}',
                 f'<form id="aspnetForm"><div>{body}</div>{side}</form>',
                 f'<form><div class="has-sidebar"><div>{body}</div>{side}</div></form>'):
        assert main_text.main_text(f"<html><body>{page}<footer>(c), all, rights</footer></body></html>") == want
    assert main_text.main_text(f'<div class="ad">{body}</div><article><p>Short, but the article itself.</p></article>') == (
        "Short, but the article itself.")


def test_suffix_tree_beats_word_frequency_where_context_helps(spark):
    rng = random.Random(1)
    phrases = ["new york city", "red hot chili", "once upon a time", "the end"]
    texts = [" ".join(rng.choices(phrases, k=40)) for _ in range(200)] + ODD
    rows = suffix_tree.score_texts(frame(spark, texts), F.col("doc_id") % 5 != 1).collect()
    held = [r for r in rows if not r["learn"] and r["doc_id"] < 200]
    assert sum(r["score"] for r in held) > 0.7 * sum(r["base_score"] for r in held)
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in (t or "").split() + [""])
    total = sum(counts.values())
    for r in rows:
        own = (texts[r["doc_id"]] or "").split() + [""]
        want = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), total) and abs(r["base_score"] - want) < 1e-6 * len(own)
    assert suffix_tree.score_texts(frame(spark, texts).limit(0), F.lit(True)).count() == 0


def test_suffix_tree_keeps_contexts_that_are_few_among_many_words(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(300)]
    texts = [t + " zig zag zog" if i % 30 == 0 else t for i, t in enumerate(texts)] + ["zig zag zog"]
    table = frame(spark, texts)
    rows = {n: {r["doc_id"]: r for r in suffix_tree.score_texts(table, F.col("doc_id") < 300, *n).collect()}
            for n in ((200_000, 500_000), (50, 20))}
    one, other = rows.values()
    # Ten of 120,000 words: by frequency alone each costs four digits, after its context next to nothing.
    assert one[300]["score"] > one[300]["base_score"] + 6
    assert all(abs(one[i]["score"] - other[i]["score"]) < 1e-6 * one[i]["n_tokens"] for i in one)


def test_words_seen_once_are_left_out_before_ngrams_are_counted(spark):
    texts = [f"once upon a{i} time there was b{i}" for i in range(200)]
    rows = frame(spark, texts).select(F.col("doc_id").alias("row"), "doc_id", F.lit(True).alias("learn"), "text")
    common, sent, count = [b"once", b"upon", b"time", b"there", b"was"], [], suffix_tree.count_ngrams
    numbered = suffix_tree.number_words(rows, common)
    words = suffix_tree.word_chances(suffix_tree.count_words(rows), common, 1.0)

    def counted(numbered, size, filters):
        at = filters[0].value if filters else np.full(1 << (suffix_tree.FILTER_BITS - 5), 0xFFFFFFFF, np.uint32)
        if size == 2:
            sent.append(sum(int(word).bit_count() for word in at[at > 0]))
        return count(numbered, size, filters)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_tree, "count_ngrams", counted)
        suffix_tree.fit_tree(numbered, words, staging.WorkingTables(spark))
    assert sent == [6]  # five words and the end of a text
    found = {tuple(r)[1:] for r in count(numbered, 2, [spark.sparkContext.broadcast(suffix_tree.key_filter(words.where("count >= 2")))]).collect()}
    assert found == {(1, 2, 200), (3, 4, 200), (4, 5, 200)}


def test_texts_meet_the_tree_in_buckets_without_a_stored_list_of_their_ngrams(spark):
    rng, lists, stage = random.Random(3), set(), staging.WorkingTables.stage
    texts = [" ".join(f"w{min(rng.randrange(60), rng.randrange(60))}" for _ in range(50)) + " zig zag zog" for _ in range(60)] + ODD[:4]

    def staged(self, df, step):
        lists.update({step} if any(kind.startswith("array") for _, kind in df.dtypes) else ())
        return stage(self, df, step)

    def scores(bucket_words):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(staging.WorkingTables, "stage", staged)
            patch.setattr(suffix_tree, "BUCKET_WORDS", bucket_words, raising=False)
            rows = suffix_tree.score_texts(frame(spark, texts), F.col("doc_id") % 5 != 1, 20, 10).collect()
        return [r["score"] for r in sorted(rows, key=lambda r: r["doc_id"])]

    assert np.allclose(scores(10**6), scores(300), rtol=1e-9)
    assert lists == {"numbered_words"}


def test_suffix_tree_leaves_no_working_tables_that_its_result_does_not_read(spark):
    from shoplens.llm import staging

    texts = ["once upon a time there was"] * 30 + ["there was a time"] * 10
    key, made = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", []
    before, stage = spark.conf.get(key, None), staging.WorkingTables.stage
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(staging.WorkingTables, "stage", lambda self, df, step: (out := stage(self, df, step), made.append(self.paths[step]))[0])
        rows = suffix_tree.score_texts(frame(spark, texts), F.col("doc_id") % 5 != 1)
    assert rows.count() == 40 and spark.conf.get(key, None) == before
    left = {path.split("/")[-2] for path in made if os.path.exists(path.removeprefix("file:"))}
    assert left == {"word_counts", "numbered_words", "scored_texts", "more_gains"} and len(made) > 12
