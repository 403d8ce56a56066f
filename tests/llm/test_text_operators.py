"""Operators on texts, against brute force, round trips and held-out rows; all rows are made up for the tests."""

import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skucast.llm import language_id, token_counts
from skucast.llm.components import connected_components
from skucast.llm.html_text import Page, default_model, extract_main_text, main_text, marginals
from skucast.llm.labelled_pages import labelled_pages
from skucast.llm.near_duplicates import near_duplicates
from skucast.llm.packing import best_fit, pack_documents
from skucast.llm.piece_codec import decode_pieces, encode_pieces
from skucast.llm.repeated_lines import drop_repeated_lines
from skucast.llm.sharding import shuffle_into_shards, write_shards
from skucast.llm.word_tokens import WordEncoder

SCHEMA = "doc_id long, text string"
ODD = ["", " ", "\n", "a", "É a.b, c.. d ,e", "  two  spaces \n\n and\tmore ", "Σίσυφος ΟΔΟΣ", "漢字 かな 😀", "<|endoftext|> x", "3.14, 'tis don't"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, words, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(words))


def brute_groups(rows, words, threshold):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w)} if 0 < len(w) < words else {tuple(w[k : k + words]) for k in range(len(w) - words + 1)}
    head = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= round(100 * threshold) * len(sets[a] | sets[b]):
            x, y = sorted((head[a], head[b]))
            head = {i: x if h == y else h for i, h in head.items()}
    return {i: (len(sets[i]), head[i], head[i] == i) for i in sets}


@pytest.mark.parametrize("words, threshold, block", [(3, 0.85, 10**6), (5, 0.8, 300)])
def test_near_duplicates_equal_brute_force(spark, words, threshold, block):
    rng = random.Random(words)
    rows = [(900, None), (901, ""), (902, "  \n"), (903, "One two"), (904, "one  TWO"), (905, "one"), (906, "One")]
    for g in range(8):
        base = prose(rng, 60).split()
        for copy in range(9):
            changed = base[:]
            for _ in range(rng.choice((0, 0, 1, 1, 2, 3, 4))):
                changed[rng.randrange(60)] = prose(rng, 1)
            rows.append((g * 20 + copy, " ".join(changed)))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("component_id", F.lit("x")).withColumn("band", F.lit(1))
    found = near_duplicates(docs, words=words, threshold=threshold, block_shingles=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_groups(rows, words, threshold)


def test_near_duplicates_with_null_and_repeated_ids(spark):
    a, b = "a b c d e f g h", "q r s t u v w x"
    docs = spark.createDataFrame([(5, a), (5, a), (7, b), (5, b), (None, a), (3, "z y")], SCHEMA)
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert found == sorted([(5, 5, True)] * 3 + [(7, 5, False), (None, None, True), (3, 3, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(500, 501 + i) for i in range(50)] + [(501, 500), (7, 7), (9, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{501 + i: 500 for i in range(50)}}


def test_word_encoder_gives_the_ids_of_the_whole_text():
    with open(path("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    whole, encoder = Tokenizer.from_str(definition), WordEncoder(definition, max_words=5)
    for text in [*ODD, " ".join(ODD), *ODD]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert encoder.encode(None) == b""


def test_packing_places_every_token_once(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(0, 60))) for i in range(200)] + [(300, None), (301, ""), (302, prose(rng, 900)), (None, "a"), (5, "b")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7).withColumn("bin", F.lit("x"))
    packed = pack_documents(docs, path("word_bpe_49k.json"), capacity=256, window_tokens=2000).toPandas()
    whole = Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows if i not in (None, 5)}
    for doc, pieces in packed[packed.doc_id.isin(list(expected))].sort_values("piece").groupby("doc_id"):
        assert [x for ids in pieces.ids for x in np.frombuffer(ids, "<u4").tolist()] == expected[doc]
        assert (pieces.length[:-1] == 256).all() and (pieces.start == 256 * pieces.piece).all()
    assert packed.doc_id.isna().sum() == 1 and (packed.doc_id == 5).sum() >= 2
    for _, held in packed.sort_values("offset").groupby("sequence_id"):
        assert (held.length.cumsum() - held.length == held.offset).all() and held.length.sum() <= 256
    assert packed.sequence_id.nunique() <= 1.05 * packed.length.sum() / 256 + 1
    assert pack_documents(docs.limit(0), path("word_bpe_49k.json")).count() == 0


def test_best_fit_takes_the_fullest_bin_that_has_room():
    where, offset, fills = best_fit(np.array([3, 6, 5, 4, 2]), 10)
    assert fills.tolist() == [10, 10] and where.tolist() == [1, 0, 1, 0, 1] and offset.tolist() == [5, 0, 0, 6, 8]


def test_pieces_equal_the_library_and_round_trip(spark):
    rows = [(i, t) for i, t in enumerate([*ODD, None, "ab " * 30000, "x" * 500, "The cat sat, and sat.\nIt slept."])]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("decoded", F.lit(0))
    model = path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in decode_pieces(encode_pieces(docs, model), model).collect():
        text = dict(rows)[r.doc_id]
        assert r.piece_ids == (None if text is None else library.encode(text)) and r.decoded == text


def test_shards_are_equal_and_hold_every_row(spark, scratch):
    rows = [(i, None if i % 9 == 0 else "é" * (i % 50)) for i in range(1003)] + [(4, "again"), (4, "again"), (None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("slot", F.lit("x")).withColumn("bucket", F.lit(2))
    sharded = shuffle_into_shards(docs, 8, bucket_bytes=500)
    write_shards(sharded, f"{scratch}/shards")
    found = spark.read.parquet(f"{scratch}/shards").toPandas()
    sizes = found.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(sizes) == 8 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    same = lambda r: (str(r[0]), str(r[1]))
    back = [(None if np.isnan(i) else int(i), t) for i, t in zip(found.doc_id, found.text)]
    assert sorted(back, key=same) == sorted(rows, key=same)
    assert abs(np.corrcoef(found.doc_id.fillna(0), found.shard)[0, 1]) < 0.15
    assert shuffle_into_shards(docs.limit(0), 8).count() == 0
    assert shuffle_into_shards(docs.limit(3), 8).select("shard").distinct().count() == 3


def test_later_occurrences_of_repeated_passages_go(spark):
    rows = [(1, "own 1\np\nq\nr\ns\nown 2"), (2, "x\np\n q\n\nr \ns\ny"), (3, "p\nq\nz"), (4, "p\nq\nr\ns"), (5, "k\nk\nk\nk\nk"),
            (6, None), (7, ""), (None, "p\nq\nr"), (8, "u\nv\nw"), (8, "u\nv\nw"), (9, "a\n\n\n\n\nb")]
    docs = spark.createDataFrame(rows, SCHEMA).select("*", F.lit("x").alias("places"), F.lit(7).alias("n_removed"))
    found = drop_repeated_lines(docs).collect()
    texts = {r.doc_id: (r.text, r.n_removed) for r in found}
    assert texts == {1: (rows[0][1], 0), 2: ("x\n\ny", 4), 3: ("p\nq\nz", 0), 4: ("", 4), 5: ("k", 4), 6: (None, 0), 7: ("", 0),
                     None: ("p\nq\nr", 0), 8: ("u\nv\nw", 0), 9: (rows[10][1], 0)}
    assert len(found) == len(rows) and found[0].places == "x"
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_passages_inside_lines_go(spark):
    passage = "The kettle sang on the old stove. Nobody heard it, for all were out. Rain fell until the evening came."
    names, rain = "It is by J. R. R. Smith. Yes. No. Well.", "雨が降っていました。猫は家で寝ていました。誰も来ませんでした。"
    shouts = " ".join(f"Lot{i}!!" for i in range(10, 40))
    rows = [(1, f"First. {passage} Own end."), (2, f" Own start. {passage} More text.\nLast line."), (3, passage.replace(". ", ".\n") + "\nx"),
            (4, f"Here. {names} One hand."), (5, f"There. {names} Another hand."), (6, f"夜は長い。{rain}"), (7, f"朝です。{rain}"),
            (8, "A. B.\nC. D.\nE"), (9, "x\nA. B.\nC. D.\nE"), (10, f"One. {shouts}"), (11, f"Two. {shouts}")]
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {**{i: (t, 0) for i, t in rows}, 2: (" Own start. More text.\nLast line.", 3), 3: ("x", 3), 7: ("朝です。", 3), 9: ("x", 3), 11: ("Two.", 30)}


def test_first_copy_of_a_text_loses_an_older_passage(spark):
    around = "a\nb\nc\np\nq\nr\nd\ne\nf"
    docs = spark.createDataFrame([(1, "p\nq\nr"), (2, around), (3, around)], SCHEMA)
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(docs).collect()}
    assert found == {1: ("p\nq\nr", 0), 2: ("a\nb\nc\nd\ne\nf", 3), 3: ("", 9)}


def test_languages_of_held_out_texts(spark):
    rng, letters = random.Random(1), {"aa": "abcdefg", "bb": "defghij", "cc": "жзийкла"}
    rows = [(i, prose(rng, rng.randint(3, 40), letters[lang]), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 120)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 -- 34", "bb"), (902, "abc", None), (903, "", "cc")],
                                 SCHEMA + ", lang string").withColumn("score", F.lit("x"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train_language_model(docs.filter(~held))
    found = {r.doc_id: r for r in language_id.identify_language(docs, model).collect()}
    third = [(i, lang) for i, _, lang in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([found[i].lang_pred == lang for i, lang in third]) > 0.97
    assert np.mean([found[i].accepted for i, _ in third]) > 0.97
    assert all((found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0, False) for i in (900, 901, 903))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.train_language_model(docs.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify_language(docs, None).collect()} == {"und"}


def test_content_model_on_pages_it_never_saw():
    model, wrong, total = default_model(), 0, 0
    for html in labelled_pages(60, seed=77):
        page = Page(html)
        sure, _ = marginals(page, page.features(), model)
        truth = [0] * len(page.tags)
        for node in range(1, len(truth)):
            truth[node] = int(page.attributes[node].get("data-main", truth[page.parents[node]]))
        texts = [node for node, _, text in page.texts if text.strip()]
        wrong, total = wrong + sum((sure[n] >= 0.5) != truth[n] for n in texts), total + len(texts)
    assert wrong < 0.02 * total


def test_marginals_equal_the_sum_over_all_labellings():
    page, model = Page("<div class=ad><p>a</p><article><p>b</article></div>"), default_model()
    features, n = page.features(), len(page.tags)
    containers = {"div", "article"}
    weight, content = 0.0, np.zeros(n)
    for labels in itertools.product((0, 1), repeat=n):
        log = sum(model.weights.get(f, 0) for k in range(n) if labels[k] for f in features[k])
        log += sum(model.links[page.tags[k] in containers][labels[page.parents[k]]][labels[k]] for k in range(1, n))
        weight += np.exp(log)
        content += np.exp(log) * np.array(labels)
    assert np.allclose(marginals(page, features, model)[0], content / weight)


def test_main_text_of_broken_and_empty_pages(spark):
    body = "<p>One &amp; two <b>th</b>ree<br>four.<p>Five\n  six</p>"
    rows = [(1, f"<nav><a href=/>Home</a></nav><article><h1>T</h1>{body}</article><footer>end</footer>"), (2, None), (3, ""), (4, "<br></p></div>"),
            (5, f"<html><body><div class=ad>Buy now.</div><article>{body}<div class=comments><p>First!</p></div>"),
            (6, "<article><p>" + "long words " * 50000 + "</p><script>var a = '<p>';</script></article>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("main_text", F.lit(1))
    found = {r.page_id: r.main_text for r in extract_main_text(pages).collect()}
    text = "One & two three four.\n\nFive six"
    assert found == {1: f"T\n\n{text}", 2: "", 3: "", 4: "", 5: text, 6: ("long words " * 50000).strip()}


def test_main_text_of_plain_layouts():
    """Layouts that no training page has, with sentences made up for the test."""
    one, two = "The river rose again in spring and the town moved its market.", "Farmers brought apples, honey and wool until the evening bells."
    nav, end = '<nav><a href="/">Home</a> <a href="/n">News</a></nav>', "<footer>Copyright Example Press</footer>"
    layouts = {
        f"<article><div>{one}</div><div>{two}</div></article>": [one, two],
        f"<article><h1>Places</h1><ul><li><a href=/a>Old town</a></li><li><a href=/b>{two}</a></li></ul></article>": ["Places", "Old town", two],
        f"<h1>Market</h1><p>{one}</p><p>{two}</p>": ["Market", one, two],
        f"<main><div><div>{one}</div><div>{two}</div></div></main>": [one, two],
        f"<article>{one}<br><br>{two}</article>": [f"{one} {two}"],
        f"<article><p>{one}</p><table><tr><td>Price</td><td>10</td></tr><tr><th>Weight<th>3</table></article>": [one, "Price 10", "Weight 3"],
        f"<article><p>super<wbr>cali {one}</p><p>a<img src=x>b<br>c {two}</p></article>": [f"supercali {one}", f"ab c {two}"],
    }
    for layout, blocks in layouts.items():
        assert main_text(f"<html><body>{nav}{layout}{end}</body></html>", default_model()) == "\n\n".join(blocks)
    assert main_text(f"<html><body><p>{one}</p><p>{two}</p></body></html>", default_model()) == f"{one}\n\n{two}"


def test_very_deep_pages_take_time_in_proportion():
    def seconds(depth):
        start = time.process_time()
        Page("<table><tr><td>" + "<div>" * depth + "text")
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 30 * max(seconds(8000), 0.005)


def test_token_totals_follow_inserts_deletes_and_revisions(spark, scratch):
    def counted(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("n_tokens", F.lit("x"))
        return token_counts.count_tokens(docs, path("word_bpe_49k.json"), "v1")

    first = [(1, "a b c", "s", "en"), (2, "d e", "s", None), (3, None, None, "de"), (4, "f", "t", "en")]
    totals = token_counts.TokenTotals(spark, f"{scratch}/totals")
    assert totals.commit("1", token_counts.inserted(counted(first)))
    assert not totals.commit("1", token_counts.inserted(counted(first)))
    assert totals.commit("2", token_counts.deleted(counted(first[3:])))
    assert totals.commit("3", token_counts.revised(counted(first[:1]), counted([(1, "a b c d e", "s", "fr")])))
    assert totals.commit("4", token_counts.inserted(counted(first).limit(0)))
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in totals.read().collect()}
    assert found == {("s", "fr"): (1, 5), ("s", None): (1, 2), (None, "de"): (1, 0)}
