"""The corpus operators on small rows made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest

from clicktally.llm import (
    decontaminate,
    html_text,
    languages,
    mix_sources,
    quality_model,
    quality_rules,
    secrets,
    shards,
    similar_texts,
    toxicity,
)

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def sentence(seed: int, words: int = 40, letters: str = "abcdefghij") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(words))


ODD_TEXTS = [None, "", " \n\t", "word", "word", "word " * 30_000, "𝒳 é ß ​ 漢字"]


def frame(spark, texts, langs=None, sources=None):
    rows = [
        (i, t, langs[i] if langs else None, sources[i] if sources else f"s{i % 3}", None) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def odd(spark):
    docs = frame(spark, [*ODD_TEXTS, *(sentence(i) for i in range(20))])
    nameless = docs.where("doc_id in (3, 9)").selectExpr(
        "CAST(NULL AS BIGINT) AS doc_id", "text", "lang", "CAST(NULL AS STRING) AS source", "n_chars"
    )
    return docs.unionAll(docs.where("doc_id = 8")).unionAll(nameless)


def test_similar_texts_equal_a_comparison_of_all_pairs(spark):
    texts = []
    for group in range(12):
        words = sentence(group, 60).split()
        for copy in range(group % 4 + 1):
            texts.append(" ".join(words[:-copy] + [f"new{group}{copy}{i}" for i in range(copy)] if copy else words))
    texts += [texts[3], None, "", "short text", "short text", "short"]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").split() for t in texts)]
    want = Counter()
    for i, a in enumerate(sets):
        want[i] += sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
    for settings in (similar_texts.JoinSettings(), similar_texts.JoinSettings(leaf=2, leaf_bytes=600)):
        found = similar_texts.similar_documents(frame(spark, texts), settings).collect()
        assert {r["doc_id"]: r["n_links"] for r in found} == dict(want)
    kept = {r["doc_id"] for r in similar_texts.keep_one_of_each_group(frame(spark, texts)).collect()}
    assert kept == {r["doc_id"] for r in found if r["doc_id"] == r["class_id"]}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).selectExpr("lpad(id, 3, '0') AS a", "lpad(id - 1, 3, '0') AS b")
    assert {r["root"] for r in similar_texts.connected(edges).collect()} == {"000"}


def test_tiles_find_moved_sentences_and_never_overlap():
    item = np.arange(30, dtype=np.uint32)
    doc = np.r_[np.full(5, 99), item[15:], np.full(3, 98), item[:15]].astype(np.uint32)
    assert decontaminate.greedy_tiles(doc, item, 5) == [(23, 0, 15), (5, 15, 15)]
    assert decontaminate.greedy_tiles(doc[:8], item, 5) == []


def test_contaminated_documents_go_and_others_stay(spark, odd):
    item = sentence(500, 30)
    moved = " ".join(item.split()[15:] + ["and"] + item.split()[:15]).upper()
    docs = frame(spark, [sentence(1), f"{sentence(2)} {item}. {sentence(3)}", moved, " ".join(item.split()[:9]), None])
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id BIGINT, text STRING")
    found = decontaminate.benchmark_matches(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in found) == [(1, 7, 1.0), (2, 7, 1.0)]
    assert [r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).sort("doc_id").collect()] == [0, 3, 4]
    assert decontaminate.drop_contaminated(odd, items.limit(0)).count() == odd.count()


def test_the_mix_meets_its_targets(spark, odd):
    docs = frame(spark, [sentence(i, 5 + i % 7) for i in range(900)], sources=["a"] * 600 + ["b"] * 200 + [None] * 100)
    rows = mix_sources.mixed(mix_sources.measured(docs, "doc_id", "source")).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r["doc"]["source"] == source]
        taken = sum(r["size"] * r["times"] for r in own)
        assert abs(taken - own[0]["target"]) <= 22 and max(r["times"] for r in own) <= 3
        assert own[0]["source_size"] == sum(r["size"] for r in own)
    assert sum(r["size"] * r["times"] for r in rows) <= sum(r["size"] for r in rows)
    mixed = mix_sources.mix(odd)
    assert mixed.columns == odd.columns and mixed.where("trim(text) = ''").isEmpty()
    assert mix_sources.mix(odd.limit(0)).count() == 0


def test_the_mix_does_not_depend_on_the_number_of_slices(spark, monkeypatch):
    docs = frame(spark, [sentence(i, 5 + i % 7) for i in range(600)], sources=["a"] * 400 + ["b"] * 200)
    mixes = []
    for rows in (2_000, 2):
        monkeypatch.setattr(mix_sources, "_SLICE", rows)
        taken = mix_sources.mixed(mix_sources.measured(docs, "doc_id")).select("doc.doc_id", "times")
        mixes.append(sorted(map(tuple, taken.collect())))
    assert mixes[0] == mixes[1]


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90)], "source STRING, source_size BIGINT")
    targets = {r["source"]: r["target"] for r in mix_sources.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert targets == {"a": 30, "b": pytest.approx(800), "c": 270}


def test_shards_are_even_and_keep_copies_together(spark, odd):
    texts = [sentence(i % 1500, 3 + i % 5) for i in range(2000)]
    rows = shards.sharded(frame(spark, texts), 4, 0.02).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) < 0.08 * sum(sizes.values()) / 4
    for shard in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    where = {}
    assert all(where.setdefault(r["doc"]["text"], r["shard"]) == r["shard"] for r in rows)
    same = shards.sharded(frame(spark, ["one text"] * 800), 4).groupBy("shard").count().collect()
    assert len(same) == 4 and max(r["count"] for r in same) < 230
    assert shards.sharded(odd).count() == odd.count() and shards.sharded(odd.limit(0)).count() == 0


def test_copies_stay_together_unless_they_outweigh_a_shard(spark):
    texts = ["a" * 99] * 70 + ["b" * 99] * 60 + ["c" * 99] * 30 + [f"{i:099}" for i in range(240)]
    rows = shards.sharded(frame(spark, texts), 4).collect()
    for letter in "abc":
        assert len({r["shard"] for r in rows if r["doc"]["text"][0] == letter}) == 1
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) - 100) <= 2
    assert shards.room_left([0, 50, 200], 100) == [75, 25, 0]
    assert shards.room_left([0, 0], 0) == [0, 0]


def test_trigram_queries_follow_from_the_expressions():
    assert secrets.trigram_query("(token|api_?key)=x") == [
        frozenset({"tok", "oke", "ken", "en=", "n=x"}),
        frozenset({"api", "pik", "ike", "key", "ey=", "y=x"}),
        frozenset({"api", "pi_", "i_k", "_ke", "key", "ey=", "y=x"}),
    ]
    assert secrets.trigram_query("[0-9a-f]{32,}") == [] == secrets.trigram_query("abc|x")


def test_secrets_equal_a_plain_search(spark):
    # Made-up credentials.
    texts = [
        "API_KEY = 'abcd1234efgh' and token:short, then Secret=\"0123456789\" 𝒳 passwd=xxxxxxxxx",
        "token:secret:abcdefghijk",
        "AKIAABCDEFGHIJKL AKIASHORT " + "0f" * 20,
        None,
        "",
        "nothing here",
    ]
    assign = re.compile(secrets.BASE_RULES[0].pattern)
    for row in secrets.secret_spans(frame(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [tuple(s) for s in row["found"]] == sorted(want)


def test_postings_select_the_texts_that_answer_a_query(spark):
    """Made-up texts, one of them twice."""
    texts = ["my token", "token", "tok oken", "apikey and token", "tok", "token"]
    docs = frame(spark, texts).withColumnRenamed("text", "t").selectExpr("t as key", "t as text")
    queries = [secrets.trigram_query("token"), [], secrets.trigram_query("my|a") or [], secrets.trigram_query("api|tok")]
    found = {r["key"]: sorted(r["rules"]) for r in secrets.candidates(docs, queries).collect()}
    assert found == {"my token": [0, 3], "token": [0, 3], "tok oken": [0, 3], "apikey and token": [0, 3], "tok": [3]}


def test_positions_of_many_secrets(spark):
    """A made-up list of checksums, longer than the blocks in which positions are summed up."""
    for n in (1, 127, 128, 129, 1000):
        text = "天" + "\n".join(f"{i:032x} file" for i in range(n))
        found = secrets.secret_spans(frame(spark, [text])).first()["found"]
        assert [(s["start"], s["end"]) for s in found] == [m.span() for m in re.finditer("[0-9a-f]{32,}", text)]


def test_secret_digest_of_a_text_without_any(spark, tmp_path):
    frame(spark, ["plain"]).write.parquet(f"{tmp_path}/documents.parquet")
    row = secrets.document_secrets(spark, str(tmp_path)).first()
    assert row["base_sha256"] == hashlib.sha256(b"").hexdigest() and row["spans"] == "" and row["n_hex"] == 0


def test_repeated_words_equal_a_plain_count(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(list("ab"), n)) for n in (5, 8, 9, 16, 30)] + [sentence(1, 12) * 3, "x " * 50, None, ""]
    for row in quality_rules.text_measures(frame(spark, texts)).collect():
        words = (texts[row["doc_id"]] or "").split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(covered))


def test_votes_separate_junk_without_labels(spark):
    good = [". ".join(sentence(i * 9 + k, 9).capitalize() for k in range(6)) + "." for i in range(80)]
    junk = [t.replace(" ", "%%% ") for t in good[:10]]
    rows = quality_rules.quality_verdicts(frame(spark, [*good, *junk, None])).collect()
    assert {r["doc_id"] for r in rows if r["kept"]} == set(range(80))
    assert quality_rules.quality_verdicts(frame(spark, ["a"]).limit(0)).count() == 0


def labels(spark, column, flags):
    return spark.createDataFrame([(i, f) for i, f in enumerate(flags)], f"doc_id BIGINT, {column} INT")


def test_toxicity_is_learned_from_words(spark, odd):
    # An invented word stands for an insult.
    texts = [sentence(i) + (" grumblox you" if i % 3 == 0 else "") for i in range(300)]
    flags = [int(i % 3 == 0) for i in range(250)]
    kept = toxicity.drop_toxic(frame(spark, texts), labels(spark, "toxic", flags))
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(300) if i % 3}
    untrained = toxicity.train_toxicity(odd, labels(spark, "toxic", []))
    assert untrained.score(None) == untrained.score("any text") == 0.5


def test_quality_is_learned_from_company(spark):
    texts = [sentence(i) if i % 2 else sentence(i).replace(" ", " $ # ") for i in range(400)]
    model = quality_model.train_quality(frame(spark, texts), labels(spark, "quality", [i % 2 for i in range(300)]))
    scores = model.scores(np.array([quality_model.pooled(t, model.vectors) for t in texts[300:]]))
    assert ((scores > 0.5) == np.arange(300, 400) % 2).mean() > 0.95
    odd = model.scores(np.array([quality_model.pooled(t, model.vectors) for t in ODD_TEXTS]))
    assert ((odd >= 0) & (odd <= 1)).all()


def test_rare_words_have_vectors_of_their_own():
    words = " ".join(f"word{i}" for i in range(20_000))
    assert len(np.unique(quality_model.tokens(words, quality_model.QualitySettings().buckets))) > 19_000


def test_company_equals_a_plain_sum():
    found, sums = np.array([3, 5, 3, 0, 0, 7]), np.zeros((9, 4), np.int64)
    quality_model.add_company(sums, found, 2)
    rng = np.random.default_rng(5)
    plus, minus = rng.integers(0, 4, 9), rng.integers(0, 4, 9)
    want = np.zeros_like(sums)
    for i, word in enumerate(found):
        for k in range(max(0, i - 2), min(len(found), i + 3)):
            if k != i:
                want[word, plus[found[k]]] += 1
                want[word, minus[found[k]]] -= 1
    assert (sums == want).all()


def test_languages_of_mixed_and_odd_texts(spark):
    letters = {"xx": "abcde", "yy": "fghij", "zz": "αβγδε"}
    names = list(letters)
    texts = [sentence(i, 30, letters[names[i % 3]]) for i in range(90)]
    model = languages.train_languages(frame(spark, texts, [names[i % 3] for i in range(90)]))
    mixed = f"{sentence(900, 20, 'abcde')} {sentence(901, 9, 'fghij')} {sentence(902, 20, 'abcde')}"
    got = model.label([mixed, sentence(903, 5, "αβγδε"), "", "12 34!", "漢字"])
    assert got[0][0] == "xx" and got[0][2] == "xx:20,yy:9,xx:20" and got[1][0] == "zz"
    assert [g[0] for g in got[2:4]] == ["und", "und"] and got[4][0] in names
    assert languages.train_languages(frame(spark, ["text"])).label(["text"]) == [("und", 0.0, "")]


def test_best_paths_equal_trying_all_of_them():
    import itertools

    rng = np.random.default_rng(2)
    scores = [rng.normal(0, 3, (n, 3)).astype(np.float32) for n in (5, 0, 1, 7)]
    for found, table in zip(languages.best_paths(scores, 2.0), scores, strict=True):
        def total(path, table=table):
            return sum(table[i, p] for i, p in enumerate(path)) - 2 * sum(a != b for a, b in itertools.pairwise(path))

        best = max(itertools.product(range(3), repeat=len(table)), key=total)
        assert total(found) == pytest.approx(total(best), abs=1e-4)


def test_main_text_leaves_out_what_surrounds_it():
    body = "".join(f"<p>{sentence(i, 25)}</p>" for i in range(3))
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a> <a href=y>News</a></nav>"
        f"<div class='cookie-notice'>We use cookies on this site to serve you.</div><article><h1>A &amp; B</h1>{body}"
        "<p>Short<br>end.</p><div class=comments><p>First! Great article, thank you so much for it.</p></div></article>"
        "<script>var a = '<p>no</p>';</script><footer>&copy; us</footer>"
    )
    want = ["A & B", *(sentence(i, 25) for i in range(3)), "Short end."]
    assert html_text.main_text(page) == "\n\n".join(want)
    assert html_text.main_text(page[: page.index("Short")]) == "\n\n".join(want[:-1])
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p><br>") == ""


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("<body class='single-post has-sidebar'>", "</body>"),
        ("<body><article class='post share'>", "</article></body>"),
        ("<body><form id=form1 action=x>", "</form></body>"),
        ("<body><form id=form1 action=x><article>", "</article></form></body>"),
        ("<body><div class='layout-sidebar'><div class=text>", "</div></div></body>"),
        ("<body><div class='entry-content social-share'>", "</div></body>"),
        ("<body><div class=ad>An advert that is never closed.", "</body>"),
    ],
)
def test_names_around_a_whole_page_do_not_hide_it(start, end):
    want = [sentence(i, 25) for i in range(3)]
    comments = f"<div class=comments><p>{sentence(9, 30)}</p></div>"
    page = f"<html>{start}<nav><a href=x>Home</a></nav>{''.join(f'<p>{t}</p>' for t in want)}{comments}{end}</html>"
    text = html_text.main_text(page)
    assert all(t in text for t in want) and sentence(9, 30) not in text and "Home" not in text


@pytest.mark.parametrize(
    "tag",
    ["<svg class='line'/>", "<object data='x' />", "<button>", "<noscript>", "<select>", "<template>", "<svg>", "<object>"],
)
def test_hidden_tags_without_an_end_do_not_hide_the_rest(tag):
    name = re.match(r"<(\w+)", tag)[1]
    first, second, third = (sentence(i, 25) for i in range(3))
    later = f"<{name}>Not <{name}>to be</{name}> shown</{name}>"
    assert html_text.main_text(f"<p>{first}</p>{tag}<p>{second}</p>{later}<p>{third}</p>") == f"{first}\n\n{second}\n\n{third}"
    assert html_text.main_text(f"<p>{first}</p><script>var a = 1;<p>{second}</p>") == first


@pytest.mark.parametrize(
    "page",
    [
        "<article><h1><a href=x>{title}</a></h1><p>{0}</p><p>{1}</p></article>",
        "<article><h1>{title}</h1><p><a href=x>{0}</a></p><p>{1}</p></article>",
        "<article><h1>{title}</h1><p>{0}</p><section id=related-work><p>{1}</p></section></article>",
        "<article><h1>{title}</h1><section id=login><p>{0}</p></section><section id='search-algorithms'><p>{1}</p></section></article>",
        "<article><h1>{title}</h1><div class='elementor-element elementor-widget'><p>{0}</p></div><p>{1}</p></article>",
        "<div class='elementor-widget'><h1>{title}</h1></div><div class='elementor-widget'><p>{0}</p><p>{1}</p></div>",
        "<article><div class=entry-header><h1>{title}</h1></div><p>{0}</p><p>{1}</p></article>",
        "<div class=entry-header><h1>{title}</h1></div><p>{0}</p><p>{1}</p>",
        "<article data-id=widget><h1>{title}</h1><div data-class='menu' data-id='ad'><p>{0}</p></div><p>{1}</p></article>",
    ],
)
@pytest.mark.parametrize("words", [12, 40, 80])
def test_articles_are_kept_whole(page, words):
    title, texts = "Six words that name the page", [sentence(1, words), sentence(2, words)]
    menu = "<ul class=menu><li><a href=a>Home</a></li><li><a href=b>About us</a></li></ul>"
    beside = "<div class='site-footer'>Made up 2024</div><div class=ad-slot>Buy now</div><div id=comments><p>So true</p></div>"
    html = f"<html><body>{menu}{page.format(*texts, title=title)}{beside}</body></html>"
    assert html_text.main_text(html).split("\n\n") == [title, *texts]


@pytest.mark.parametrize("words", [12, 40, 80])
def test_text_after_a_list_of_links_is_kept(words):
    first, second = sentence(3, words), sentence(4, words)
    links = "".join(f"<li><a href={i}>{sentence(i, 2)}</a></li>" for i in range(5))
    assert html_text.main_text(f"<body><p>{first}</p><ul>{links}</ul><p>{second}</p></body>") == f"{first}\n\n{second}"


def test_long_comments_stay_out():
    comments = "".join(f"<article class=comment><p>{sentence(i, 40)}</p></article>" for i in range(20))
    page = f"<body><div class=post><p>{sentence(50, 25)}</p></div><div id=comments>{comments}</div></body>"
    assert html_text.main_text(page) == sentence(50, 25)


def test_pipeline_runs_on_odd_rows(spark, odd, tmp_path):
    odd.selectExpr("*", "doc_id AS `a.b`", "1 AS slot").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, 0), (11, None)], "doc_id BIGINT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, sentence(19))], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and sentence(19) not in {r["text"] for r in rows} and sentence(0) in {r["text"] for r in rows}
    assert all(r["a.b"] == r["doc_id"] for r in rows)
    assert len(corpus_pipeline.STAGES) == 5


def test_a_unique_text_stays_if_its_id_belongs_to_a_copy_too(spark):
    texts = [(3, sentence(1)), (7, sentence(1)), (7, sentence(2)), (9, sentence(3)), (9, sentence(3)), (None, sentence(4)), (None, sentence(4))]
    docs = spark.createDataFrame(texts, "doc_id BIGINT, text STRING")
    kept = similar_texts.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([texts[0], texts[2], texts[3], texts[5]], key=str)
    classes = {(r["doc_id"], r["class_id"]) for r in similar_texts.similar_documents(docs).collect()}
    assert classes == {(3, 3), (7, 3), (7, 7), (9, 9), (None, None)}
    assert similar_texts.similar_documents(docs.where("false")).count() == 0


def plain_tiles(doc: list[int], item: list[int], least: int) -> list[int]:
    """Lengths of the tiles, found by trying every pair of places again for each tile."""
    doc, item, lengths = [("d", w) for w in doc], [("d", w) for w in item], []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and item[i + n][0] == "d":
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < least:
            return lengths
        lengths.append(n)
        for k in range(n):
            doc[d + k], item[i + k] = ("doc", d + k), ("item", i + k)


def test_tiles_equal_a_plain_search():
    rng = np.random.default_rng(8)
    for size in (2, 3, 8):
        for _ in range(15):
            doc, item = (rng.integers(0, size, n).astype(np.uint32) for n in (60, 25))
            found = decontaminate.greedy_tiles(doc, item, 3)
            assert [n for _, _, n in found] == plain_tiles(doc.tolist(), item.tolist(), 3)
            for d, i, n in found:
                assert (doc[d : d + n] == item[i : i + n]).all()


def test_short_items_repeated_words_and_unspaced_text(spark):
    item = "这是一个测试项目的文字"
    texts = ["a secret word in a text", "Word!", "word " * 200_000, f"前面有别的话{item}。后面也有", None]
    items = spark.createDataFrame([(1, "word"), (2, "word " * 100), (3, item)], "item_id BIGINT, text STRING")
    found = decontaminate.benchmark_matches(frame(spark, texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in found) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]
    assert decontaminate.benchmark_matches(frame(spark, texts).where("false"), items).count() == 0


def test_quality_without_labels_or_documents(spark, tmp_path):
    docs = frame(spark, ["some text", None, ""])
    docs.write.parquet(f"{tmp_path}/a/documents.parquet")
    docs.where("false").write.parquet(f"{tmp_path}/b/documents.parquet")
    for folder in "ab":
        spark.createDataFrame([], "doc_id BIGINT, quality INT").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
    found = quality_model.document_quality(spark, f"{tmp_path}/a").collect()
    assert {(r["score"], r["predicted"]) for r in found} == {(0.5, 0)} and len(found) == 3
    assert quality_model.document_quality(spark, f"{tmp_path}/b").count() == 0


def test_labelling_with_many_languages_stays_within_bounds():
    """A hundred made-up languages, each with its own letters' frequencies."""
    rng = np.random.default_rng(7)
    grams = np.log(rng.dirichlet(np.ones(1 << 16), 100)).T.astype(np.float32)
    model = languages.LanguageModel(tuple(f"l{i}" for i in range(100)), grams, np.zeros((len(languages.SCRIPTS) + 2, 100), np.float32))
    texts = [sentence(i, 400) for i in range(30)]
    once = model.label(texts)
    tracemalloc.start()
    assert model.label(texts * 20) == once * 20
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 500 << 20
