"""Secrets, spellings and infilling against plain versions of the same rules; all rows are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skucast.llm.infilling import CutIndex, InfillingRule, fill_in_middle, restored
from skucast.llm.secrets import EntropyRule, find_secrets, secret_spans, spelled, window_entropies
from skucast.llm.spelling import count_words, group_spellings, near_words

HEX = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"  # made up, no real secret
RANDOM = "Zk3jf82HsKq91LmPz0XvBt7Yw4NcRg"  # made up, no real secret


def test_entropies_equal_a_fresh_count_of_every_window():
    rng = random.Random(1)
    run = "".join(rng.choices("abcXYZ019", k=200))
    for window in (1, 5, 24):
        want = [sum(-c / window * math.log2(c / window) for c in Counter(run[i : i + window]).values()) for i in range(len(run) - window + 1)]
        assert list(window_entropies(run, window)) == pytest.approx(want)


@pytest.mark.parametrize("text, spans", [
    (None, []), ("", []), ("token: short", []), ("no secrets here, only Donaudampfschifffahrtselektrizitaetenhauptbetriebswerk", []),
    (f'é token = "{HEX}"', [("assign", 2, 51), ("hex", 11, 51)]),
    ("token: token: abcdefgh", []), ("ſecret=abcdefgh PASSWD:'abcdefgh", [("assign", 16, 32)]),
    ("x AKIAABCDEFGHIJKL AKIAABC", [("access", 2, 18)]), (HEX[:23] + "g" + HEX[:23], []), (HEX[:23], []),
    (f"see {RANDOM}.", [("entropy", 4, 34)]), (HEX.upper(), [("entropy", 0, 40)]),
    (f"sha256:{HEX.upper()} 123e4567-e89b-12d3-a456-426614174000 base64,{RANDOM}", []),
])
def test_spans_of_one_text(text, spans):
    assert secret_spans(text, EntropyRule()) == spans


def test_long_random_strings_are_covered():
    rng = random.Random(2)
    text = "".join(rng.choices(string.ascii_letters + string.digits, k=50_000))
    spans = secret_spans(text, EntropyRule())
    assert sum(end - start for _, start, end in spans) > 49_900 and len(spans) < 20


def test_known_formats_equal_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["token", "Password", "api_key", "apikey", '"', "'", " ", "=", ":", "AKIA", "AB12", HEX, HEX[:9], "é", "\n", "secret"]
    rows = [(i, "".join(rng.choices(parts, k=30)), "x") for i in range(200)] + [(7, None, "x"), (7, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")

    def plain(text):
        found = [(m.start(), 0, m.end()) for m in re.finditer(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text or "") if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))

    known = spelled(F.filter("secrets", lambda s: s["kind"] != "entropy"))
    got = find_secrets(docs).select("text", known.alias("known")).collect()
    assert len(got) == len(rows) and all(r.known == plain(r.text) for r in got)
    assert sum(bool(r.known) for r in got) > 50
    assert find_secrets(docs.limit(0)).count() == 0


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def some_words():
    rng = random.Random(5)
    words = Counter({"x" * 3000: 5, "x" * 3001: 70, "x" * 2999 + "y": 9, "a": 4, "b": 4})
    for _ in range(50):
        base = "".join(rng.choices("abcdéß漢", k=rng.choice([1, 2, 7, 8])))
        for _ in range(6):
            word = base
            for _ in range(rng.choice([0, 1, 1, 2])):
                i = rng.randrange(len(word) + 1)
                word = word[:i] + rng.choice(["", "a", "é"]) + word[i + rng.choice([0, 1]) :]
            words[word or "e"] += rng.choice([1, 3, 30, 400, 9000])
    return words


def test_spellings_equal_brute_force(spark):
    words = some_words()
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}
    rows = [(w, n - 1, "x") for w, n in words.items()] + [(w, 1, None) for w in words] + [(None, 5, "x")]
    table = spark.createDataFrame(rows, "word string, n long, form string")
    assert {tuple(r) for r in group_spellings(table).collect()} == want
    # Blocks dealt into many parts lose no pair and repeat none.
    for size in (1, 3):
        pairs = near_words(spark.createDataFrame(list(words.items()), "word string, n long"), part_words=size).collect()
        assert sorted((r.word, r.other) for r in pairs) == sorted((w, v) for w in near for v in near[w])
    assert group_spellings(table.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straßen STRAẞEN straßen.straßen", "Éclairs éclairs ÉCLAIRS", "kurz abcdefg1abcdefg", "abcdefg", None, "", "퟿"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    want = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            want[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    want = {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
    assert want == {"straßen": 3, "Éclairs": 2, "abcdefg": 3}
    for at_once in (1, 1000):
        assert {r.word: r.n for r in count_words(docs, words_at_once=at_once).collect()} == want


def test_cuts_are_found_in_every_block():
    rng = random.Random(8)
    for _ in range(200):
        text = "".join(rng.choices("ab é\n漢😀", k=rng.choice([0, 1, 6, 60])))
        for unit, units in (("character", list(text)), ("word", re.findall(r"^[ \n]+|[^ \n]+[ \n]*", text))):
            index = CutIndex(text.encode(), unit, block=7)
            assert (index.n_units, index.n_points) == (len(units), len(text))
            starts = [0, *itertools.accumulate(map(len, units))]
            assert [index.find(k) for k in range(len(units) + 1)] == [(len(text[:at].encode()), at) for at in starts]


def test_infilling_equals_plain_slices_and_gives_the_text_back(spark):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("ab é<>PSM\n漢😀", k=rng.choice([1, 9, 9000]))), "x") for i in range(300)]
    rows += [(500, None, "x"), (501, "", "x"), (502, "a<S>b", "x"), (None, "some text", "x"), (3, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    seen = Counter()
    for row in made:
        text, n = row.text or "", len(row.text or "")
        digest = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        p, m, s = text[:a], text[a:b], text[b:]
        if not text or h[2] % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
            want = ("plain", n, None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", n, len(p), len(m), f"<S>{s}<P>{p}<M>{m}")
        else:
            want = ("psm", n, len(p), len(m), f"<P>{p}<S>{s}<M>{m}")
        assert (row.form, row.n_units, row.prefix_chars, row.middle_chars, row.output) == want and row.back == text
        seen[row.form] += 1
    assert len(seen) == 3
    words = fill_in_middle(docs, rule=InfillingRule(unit="word", changed=100)).withColumn("back", restored(F.col("output"), F.col("form")))
    assert words.filter("back <> coalesce(text, '')").count() == 0
    assert fill_in_middle(docs.limit(0)).count() == 0
