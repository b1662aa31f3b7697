"""Each corpus operator against a plain version over small rows made up for the tests."""

import os
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tabload.llm import decontaminate, html_text, language, licenses, ngram_join, pieces, quality, url_filter, vector_dedup
from tabload.llm.storage import SharedTables

DOCS = "doc_id long, text string, n long, id string"


def made_up(seed: int, words: int) -> list[str]:
    """Random invented words."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abdeiklmnorst"), 5)) for _ in range(words)]


def documents(spark, texts):
    """Documents with columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], DOCS)


def odd_texts():
    return [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "¿?"), (None, "no id here at all")]


def test_similar_documents_equal_brute_force(spark):
    base = made_up(1, 60)
    texts = [(i, " ".join(made_up(10 + i, 40))) for i in range(5)]
    texts += [(10 + i, " ".join(base[:i] + ["changed"] + base[i:])) for i in range(0, 60, 6)]
    texts += [(100 + i, " ".join(base).upper()) for i in range(4)] + odd_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(documents(spark, texts), 3, 90).collect()}
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(len(w) - 2, min(len(w), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations([i for i in sets if i is not None and sets[i]], 2):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_only_a_part_of_the_ngrams_is_moved_at_a_time(spark, monkeypatch):
    save, counts = SharedTables.save, []

    def count(self, df):
        out = save(self, df)
        if df.columns == ["gram"]:
            counts.append(out.count())
        return out

    monkeypatch.setattr(SharedTables, "save", count)
    words = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([(i, " ".join(words[i:])) for i in range(4)], "doc_id long, text string")
    assert {r.component_id for r in ngram_join.similar_documents(docs).collect()} == {0}
    assert 0 < max(counts) < sum(counts) / 2


def test_python_gets_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 4000, numPartitions=1).select(F.repeat(F.lit("made up "), 250).alias("text"))
    got = [r["size"] for r in SharedTables(spark).save(texts.mapInArrow(sizes, "size long")).collect()]
    assert sum(got) > 8_000_000 and max(got) < 3_000_000


@pytest.mark.parametrize("module, run", [(language, language.learn_languages), (ngram_join, lambda docs: ngram_join.similar_documents(docs).collect())])
def test_python_counts_long_texts_in_small_batches(spark, folder, monkeypatch, module, run):
    cut = module.chunks

    def noted(batches, column):
        for batch in batches:
            with open(f"{folder}/sizes", "a") as out:
                print(batch.nbytes, file=out)
            yield from cut([batch], column)

    monkeypatch.setattr(module, "chunks", noted)
    run(spark.range(0, 4000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("made up "), 250).alias("text"), F.lit("en").alias("lang")))
    with open(f"{folder}/sizes") as sizes:
        got = [int(n) for n in sizes]
    assert sum(got) > 8_000_000 and max(got) < 3_000_000


def test_licenses(spark):
    # Misspelt on purpose.
    texts = [(1, "Code: Apache\nLicense, version 2. MIT license"), (2, "gnu generl public licens"), (3, "apache"), (4, "license mit"), *odd_texts()]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert got[1][1:7] == (7, 2, 1, 5, "apache,mit", "apache,mit") and got[1].score == 1
    assert got[2][1:7] == (4, 0, None, None, "", "gpl") and 0 < got[2].score < 1 and got[2].matches[0].errors == 2
    assert all(got[i].labels == "" and got[i].score == 0 for i in (3, 4, 900, 901, 902, 903, 904))


def test_licences_do_not_depend_on_the_rows_around_them(spark):
    # Misspelt on purpose.
    alone = licenses.scan_licenses(documents(spark, [(1, "GNU General")]).coalesce(1)).first()
    assert (alone.labels, alone.n_words) == ("", 2)
    texts = [(1, "ends in g"), (2, "nu general public license"), (3, "e"), (4, "gnu general public licens"), (5, "e")]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(spark, texts).coalesce(1)).collect()}
    assert got == {1: "", 2: "gpl", 3: "", 4: "gpl", 5: ""}


def test_words_that_end_in_nul_are_words_of_their_own(spark):
    texts = [(1, "a"), (2, "a\x00"), (3, "a\x00\x00"), (4, "A")]
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(documents(spark, texts), 3, 90).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 1}


def test_languages_and_mixed_spans(spark):
    north, south = made_up(4, 30), [w.replace("a", "u").replace("e", "w") + "zu" for w in made_up(5, 30)]
    rows = [(i, " ".join(np.random.default_rng(i).choice(words, 40)), lang) for i, (words, lang) in enumerate([(north, "nn"), (south, "ss")] * 10)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(1, " ".join(north)), (2, " ".join(south[:20] + north)), *odd_texts()]
    got = {r.doc_id: r for r in language.identify_languages(documents(spark, texts), model).collect()}
    assert got[1].language == "nn" and got[1].score == 1
    assert [(s.first_word, s.n_words, s.language) for s in got[2].spans] == [(0, 20, "ss"), (20, 30, "nn")]
    assert all(got[i].language == "und" and got[i].score == 0 for i in (900, 901, 902, 904))


def test_pieces_equal_the_library_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, transducer = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_transducer(path)
    texts = [(i, t) for i, t in enumerate(["The cat  sat\n on 1234 mats.", "naïve 漢字 🙂 \x00", " " * 20 + "x", "aaaaaaaaaaaa", "<s>", " ".join(made_up(6, 500))])] + odd_texts()
    got = pieces.decode_texts(pieces.encode_texts(documents(spark, texts), transducer), transducer).collect()
    assert {r.doc_id: (r.pieces, r.text) for r in got} == {i: (library.encode(t or ""), t or "") for i, t in texts}
    assert sorted(map(tuple, pieces.encode_texts(documents(spark, texts), transducer, spelt=True).collect()), key=str) == sorted(map(tuple, got), key=str)


def test_long_and_unknown_words_go_the_same_way_as_others():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, transducer = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_transducer(path)
    texts = ["".join(made_up(7, 60)), "a" * 300, "漢字" * 50, "x\ny\x00🙂\ud7ff", "", "\n", *made_up(8, 300)]
    assert [x.tolist() for x in transducer.encode(texts)] == library.encode(texts)
    assert [x.tolist() for x in transducer.encode(texts)] == library.encode(texts)


def test_models_without_merge_rules_are_refused(monkeypatch):
    class Unigram(sentencepiece.SentencePieceProcessor):
        def get_score(self, i):
            return -1.5

    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", Unigram)
    with pytest.raises(ValueError, match="merge rules"):
        pieces.load_transducer()


def test_url_rules_equal_a_plain_reading(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = ["http://A.Example.NET/en/1", "https://example.net/de/", "http://example.com/de/x?y=/", "http://x.org/fr/", "http://x.org/fr", "http://net", "http://net/", "no scheme", None, "://", "http://badexample.com/de/"]
    got = url_filter.judge_urls(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, keys string"), rules).collect()
    expected = ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, "net/", None, None, None, None]
    assert [r.rule for r in sorted(got)] == expected
    assert [r.verdict for r in sorted(got)] == [rules.get(r, "allow") for r in expected]


def test_cascade_is_exact_for_many_keys(spark):
    keys = spark.range(3000).selectExpr("concat('k', id) AS key", "id % 7 = 0 AS listed")
    cascade = url_filter.Cascade(keys.where("listed"), keys)
    assert len(cascade.filters) > 1
    assert keys.where(cascade.holds(keys.key) != keys.listed).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((40, 16))
    vectors = np.repeat(centres, 5, axis=0) + rng.standard_normal((200, 16)) * 0.12
    vectors = np.concatenate([vectors, vectors[:3]]).astype(np.float32)
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, []), (1005, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    got = {r.vec_id: r for r in vector_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert len(got) == len(rows) and all(got[i].n_links <= n for i, n in enumerate(links))
    assert sum(got[i].n_links for i in range(len(links))) >= 0.99 * links.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_quality_on_texts_it_has_not_seen(spark):
    rows = [(i, " ".join(w + ("%%%" if i % 3 == 0 else "") for w in made_up(100 + i, 30)), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(table.select("doc_id", "text"), table.where("doc_id < 200"))
    got = {r.doc_id: r.score for r in quality.score_quality(table, model).collect()}
    assert np.mean([(got[i] > 0.5) == label for i, _, label in rows[200:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(documents(spark, odd_texts()), model).collect())


def test_benchmark_passages(spark):
    items = [(i, " ".join(made_up(200 + i, 20 + i))) for i in range(10)] + [(90, None), (91, "")]
    near = items[3][1].split()
    near[1] = "changed"
    texts = [(1, "Well: " + items[2][1].upper() + " and so on"), (2, " ".join(made_up(300, 33) + near)), (3, " ".join(made_up(301, 90))), *odd_texts()]
    got = decontaminate.find_benchmark_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {(1, 2, 1), (2, 3, 33)}


def test_benchmark_items_with_a_word_left_out_at_the_edge_of_a_text(spark):
    item, other = made_up(310, 50), made_up(311, 40)
    texts = [(1, item[1:] + other), (2, other + item[:-1]), (3, item[1:]), (4, item[:-1]), (5, item[:20] + item[21:]), (6, item[:30])]
    got = decontaminate.find_benchmark_passages(documents(spark, [(i, " ".join(t)) for i, t in texts]), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.n_words) for r in got} == {(1, 0, 49), (2, 40, 49), (3, 0, 49), (4, 0, 49), (5, 0, 49)}


def test_article_after_nested_blocks(spark):
    pages = [
        "<div class='sidebar'><div>Links</div></div><article><p>Story</p></article>",
        "<div><div><div class='menu'><div><div>Links</div></div></div></div></div><div><div><p>Story</div></div>",
    ]
    rows = [(i, f"http://{i}/", page) for i, page in enumerate(pages)]
    assert [r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()] == ["Story"] * 2


@pytest.mark.parametrize("page, text", [
    ("<article class='post comments-open'><p>Story</article>", "Story"),
    ("<body class='has-sidebar'><p>Story</p></body>", "Story"),
    ("<div class='with-sidebar'><p>Story</p></div><div class='sidebar-left'>Links</div>", "Story"),
    ("<div class='menu-page'><article>Story</article></div>", "Story"),
    ("<article><p title=it's>One<p>It's two</article>", "One\nIt's two"),
    ("<article><p title='a > b' data-x=\"<p>\">One</article>", "One"),
    ("<article><p>One <span class='ad'>Buy <b>now</b></span>two<a class='share' href=/>Share</a> <span>three</span></article>", "One two three"),
])
def test_markup_and_names_do_not_hide_the_article(spark, page, text):
    got = html_text.extract_main_text(spark.createDataFrame([(1, "http://a/", page)], "page_id long, url string, html string"))
    assert [r.text for r in got.collect()] == [text]


def test_article_text(spark):
    page = "<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>One &amp; two</h1>{}</article><div class='comments'>No</div></body></html>"
    pages = [(1, "http://a/1", page.format("<p>Some <b>bold</b>\n text.<p>More")), (2, "http://a/2", page.format("<script>x='<p>'</script><p>Only")), (3, None, None), (4, "http://b/", "<p>Loose &lt;text"), (5, "http://a/3", "")]
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    expected = {1: "One & two\nSome bold text.\nMore", 2: "One & two\nOnly", 3: "", 4: "Loose <text", 5: ""}
    assert got == {i: (t, len(t)) for i, t in expected.items()}


def test_texts_are_not_shuffled_to_leave_few_documents_out(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "a text with words", "en"), (2, None, "en"), (3, "123", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_language(spark, docs, "")
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert [r.doc_id for r in kept.collect()] == [1]


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert 0.6 * len(texts) < len(got) and all(re.search(r"\w", t) for t in got.values())
    assert sum(got[i] == texts[i] for i in got) > 0.8 * len(got)
