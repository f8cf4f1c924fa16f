"""Corpus operators against brute force, round trips and held-out texts. All texts are made up for the tests."""

import itertools
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import contamination, language, page_text, pieces, quality, repeated_lines, secret_scan, similar_texts, token_lengths, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, text_key string, row string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "to", "vi", "du", "pe", "zo")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_texts():
    base = prose(1, 200).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (3, 90, 150)]
    far = " ".join(w if i % 9 else "other" for i, w in enumerate(base))
    return [" ".join(base), *near, far, " ".join(base), None, "", "  \n ", "one", "one", "One two", prose(2, 30000), "éß 中 \U0001f389 x"]


def table(spark, texts, start=0):
    rows = [(start + i, t, "en", "s", 0, "n", "k", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(texts, k, percent):
    sets = [shingles(t, k) for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label)]


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_similar_groups_equal_all_pairs(spark, k, percent):
    texts = odd_texts()
    rng = random.Random(5)
    base = prose(9, 60).split()
    for _ in range(60):  # near copies with one to six changes
        copy = list(base)
        for _ in range(rng.randint(1, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS) + "x"
        texts.append(" ".join(copy))
    got = similar_texts.similar_text_groups(table(spark, texts), k, percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == components(texts, k, percent)


def test_similar_groups_with_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None), (3, "z y x w v u")]
    got = similar_texts.similar_text_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.is_first) for r in got) == [
        ("3", "3", True), ("7", "7", True), ("7", "7", True), ("None", "7", False), ("None", "None", True)
    ]


def test_repeated_lines_go_and_first_ones_stay(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\n c \ny", "a\na\na\na\na", "b\nc", None, "", "a\nb\nc", "q\nr"]
    got = repeated_lines.remove_repeated_lines(table(spark, texts)).orderBy("doc_id")
    assert got.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "lines_removed"]
    assert [r.text for r in got.collect()] == ["a\nb\nc\nd", "x\n\ny", "a", "b\nc", None, "", "", "q\nr"]


def test_repeated_lines_with_other_white_space(spark):
    texts = ["a\nb\nc\nd", "x\r\na\r\nb\r\nc\r\ny\r\n", "\ta\n\t\tb\n\u00a0c\t\nz", "k\r\n\r\nq\r\n\r\nm", "l\r\n\r\nq\r\n\r\nn", "\t\r\na\r\nb\r\nc\r\n\u3000"]
    got = repeated_lines.remove_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "x\r\ny\r\n", "z", texts[3], texts[4], ""]


def without_repeated_lines(texts, width):
    """Texts without the lines that a later occurrence of a window of filled lines covers, one after the other."""
    seen, kept = set(), []
    for text in texts:
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        covered = set()
        for start in range(len(filled) - width + 1):
            places = filled[start : start + width]
            window = tuple(lines[i].strip() for i in places)
            covered |= set(places) if window in seen else set()
            seen.add(window)
        left = "\n".join(line for i, line in enumerate(lines) if i not in covered)
        kept.append((left if left.strip() or not covered else "", len(covered)))
    return kept


@pytest.mark.parametrize("width", [1, 2, 3])
def test_repeated_lines_equal_plain_search(spark, width):
    rng = random.Random(width)
    texts = ["\n".join(rng.choices(["a", "b", " b", "c\t", "", " ", "d e"], k=rng.randint(0, 14))) for _ in range(150)]
    got = repeated_lines.remove_repeated_lines(table(spark, texts).repartition(7), width).orderBy("doc_id").collect()
    assert [(r.text, r.lines_removed) for r in got] == without_repeated_lines(texts, width)


def test_items_are_found_in_long_texts(spark):
    items = [prose(100 + i, n) for i, n in enumerate((12, 25, 40, 3, 0))] + [None]
    words = items[2].split()
    texts = [prose(1, 5000) + " " + items[0].upper() + " " + prose(2, 5000), " ".join(words[:36]), " ".join(words[:20]), items[3], None, "", prose(3, 9000)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = contamination.find_contained_items(table(spark, texts), benchmark, 5, 80)
    want = [(i, j) for i, t in enumerate(texts) for j, x in enumerate(items) if shingles(x, 5) and 100 * len(shingles(x, 5) & shingles(t, 5)) >= 80 * len(shingles(x, 5))]
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == want == [(0, 0), (1, 2), (3, 3)]
    assert contamination.find_contained_items(table(spark, texts), benchmark.limit(0)).count() == 0


def model_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_equal_the_library_and_decode_exactly(spark):
    import sentencepiece

    texts = [*odd_texts(), "def f(x):\n" + " " * 29 + "return  x\t# ok\n\n\n", " lead and trail  ", "a" * 3000, "héllo\x00​"]
    library = sentencepiece.SentencePieceProcessor(model_proto=model_file())
    got = pieces.encode_texts(table(spark, texts), model_file()).orderBy("doc_id").collect()
    assert [r.pieces for r in got] == [library.encode(t or "") for t in texts]
    assert all(r.exact and r.decoded == (t or "") for r, t in zip(got, texts))


def test_encoder_remembers_few_and_only_short_words(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(pieces, "REMEMBERED_STEPS", 40)
    transducer = pieces.PieceTransducer(model_file())
    fresh = pieces.PieceTransducer(model_file())
    texts = [prose(i, 30) + f" {'qz' * 20_000}{i} word{i} #{i * 7919}" for i in range(20)]
    for text in texts:
        assert transducer.decode(transducer.encode(text)) == text
    assert max(len(transducer.known), len(transducer.known_before)) <= 50 and len(transducer.steps) <= 40
    assert max(map(len, transducer.known | transducer.known_before)) <= pieces.REMEMBERED_LENGTH
    assert transducer.encode(texts[3]).tolist() == fresh.encode(texts[3]).tolist()


def test_unigram_path_is_the_lightest_of_all():
    from sentencepiece import sentencepiece_model_pb2 as pb

    proto = pb.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.remove_extra_whitespaces = False
    scores = {"a": -3, "b": -3.5, "ab": -4, "ba": -4.2, "aba": -6.5, "bb": -9, "▁": -2, "▁a": -3.1}
    proto.pieces.add(piece="<unk>", type=2)
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score, type=1)
    transducer = pieces.PieceTransducer(proto.SerializeToString())
    names = ["<unk>", *scores]

    def lightest(text):
        if not text:
            return 0
        return min(-scores[p] + lightest(text[len(p) :]) for p in scores if text.startswith(p))

    for text in map("".join, itertools.product("ab", repeat=6)):
        assert -sum(scores[names[i]] for i in transducer.encode(text)) == pytest.approx(lightest("▁" + text))


def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_token_counts_with_long_white_space(spark):
    plain, cut = token_lengths.TokenCounter(rank_file(), 10**9), token_lengths.TokenCounter(rank_file(), 3)
    runs = ["   ", " \n\n  ", "\t\t\t\t", "     ", "\r\n\r\n", "\x1c\x1c  \x1c", "\u00a0\u2003   ", " "]
    texts = [a.join(("x", "don't", "12", "", "é!", "")) + b for a, b in itertools.product(runs, [*runs, ""])]
    assert [cut.count(t) for t in texts] == [len(plain.encoding.encode_ordinary(t)) for t in texts]
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, None, ""]
    got = token_lengths.encoded_lengths(table(spark, texts), rank_file()).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got[2:]] == [0, 0] and all(r.n_tokens > 0 for r in got[:2])
    assert token_lengths.encoded_lengths(table(spark, texts).limit(0), rank_file()).count() == 0


def test_totals_for_every_context_limit(spark):
    lengths = [0, 0, 1, 5, 5, 1023, 1024, 1025, 70000]
    got = token_lengths.context_limit_totals(spark.createDataFrame([(x,) for x in lengths], "n_tokens long")).collect()
    assert {r.context_limit for r in got} == set(lengths)
    for r in got:
        assert r.n_longer == sum(x > r.context_limit for x in lengths)
        assert r.kept_tokens == sum(min(x, r.context_limit) for x in lengths)
        assert r.tokens_longer == sum(x for x in lengths if x > r.context_limit)
    assert token_lengths.context_limit_totals(spark.createDataFrame([], "n_tokens long")).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-64, 64, (700, 12)).tolist() + [[1] * 12] * 300
    rows = [(i, v) for i, v in enumerate(vectors)] + [(5000, [1, 2]), (5001, None), (None, vectors[0]), (3, vectors[3])]
    got = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 20)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    points = np.array(vectors)
    for q in range(0, 1000, 50):
        scores = points @ points[q]
        assert found.pop(q) == [(int(i), int(scores[i])) for i in np.lexsort((np.arange(1000), -scores)) if i != q][:20]
    assert not found


def test_pivots_rule_out_other_clusters():
    rng = np.random.default_rng(4)
    centres = rng.integers(-3000, 3000, (40, 16))
    points = (centres[rng.integers(0, 40, 8000)] + rng.integers(-40, 40, (8000, 16))).astype(float)
    pivots = points[:: len(points) // vector_search.PIVOTS][: vector_search.PIVOTS]
    distances = vector_search._distances(points, pivots)
    candidates = vector_search.Candidates(np.arange(8000), points, distances)
    for query in range(0, 8000, 400):
        ids, scores = candidates.best(query, points[query], distances[query], 20)
        every = points @ points[query]
        want = [i for i in np.lexsort((np.arange(8000), -every)) if i != query][:20]
        assert ids.tolist() == want and scores.tolist() == every[want].tolist()
    assert candidates.evaluated < 20 * 8000 / 4


def test_vector_search_in_small_steps_and_empty_tables(spark):
    vectors = spark.range(60).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.lit(-1)).alias("vector"), F.lit(1).alias("length"))
    got = vector_search.top_inner_products(vectors, F.col("vec_id") == 6, 3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(13, 37), (20, 37), (27, 37)]
    assert vector_search.top_inner_products(vectors.limit(0), F.col("vec_id") == 6).count() == 0
    assert vector_search.top_inner_products(vectors, F.lit(False)).count() == 0


def test_main_text_without_names_or_article_follows_the_ratios():
    links = "".join(f"<li><a href=/{i}>{prose(i, 2)}</a></li>" for i in range(150))
    text = [prose(i, 25).replace(" ", ", ", 4) + ". " + prose(i + 50, 6) + "." for i in range(3)]
    page = f"<div><ul>{links}</ul></div><div><h2>Title</h2>{''.join(f'<p>{t}</p>' for t in text)}</div><div><i>2020</i></div>"
    assert len(links) > sum(map(len, text))
    assert page_text.main_text(page).split("\n") == ["Title", *text]


def test_main_text_leaves_out_advertisements_and_comments_inside():
    text = prose(3, 30) + "."
    for other in ("<div class=comments-section><p>Nice.</p></div>", "<ul class='user-comments'><li>Hm.</ul>", "<div class=ad-slot>Buy.</div>"):
        assert page_text.main_text(f"<article><p>{text}</p>{other}<p>End.</p></article>") == f"{text}\nEnd."
    assert page_text.main_text(f"<article><p>{text} <span class=ad>Buy <span>now</span></span>End.</p></article>") == f"{text} End."
    assert page_text.main_text(f"<div><div id=header>Site</div><p>{text}</p></div>") == text
    assert page_text.main_text(f'<article><p class="x"">{text}<p title=it\'s>End.</article>') == f"{text}\nEnd."


def test_any_page_is_read_in_linear_time(spark):
    start = time.monotonic()
    for unit in ("<div>", "<div class=menu>", '<p title="a', "<a href='", "</x>", "<div></x>", "<!--", "<script>", "<span class=ad>", "<li>a", '<b ="'):
        assert page_text.main_text("<p>Start.</p>" + unit * 50_000).startswith("Start.")
    assert time.monotonic() - start < 40
    pages = spark.createDataFrame([], "page_id long, url string, html string, text int")
    assert page_text.extract_main_text(pages).count() == 0


def test_main_text_of_pages(spark):
    page = (
        '<html><head><title>t</title></head><body><header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>'
        "<article><h1>A &amp; B</h1><p>First   <i>one</i>, with text.<p>Second<br>one &lt;here&gt;.<p>No.</article>"
        '<div id="comments"><p>Nice article, thanks a lot, really.</p></div><script>var p = "<p>x</p>";</script><footer>End</footer>'
    )
    plain = "<div><div class=menu>Home</div><div class=post><p>" + prose(1, 40) + ".</p><p>Short.</p></div></div>"
    rows = [(1, None, page), (2, "u", None), (3, "u", ""), (4, "u", "<nav>only</nav>"), (5, "u", plain)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["A & B\nFirst one, with text.\nSecond one <here>.\nNo.", "", "", "", prose(1, 40) + ".\nShort."]
    assert all(r.n_chars == len(r.text) for r in got)


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_main_text_keeps_lists_sections_and_tables(around):
    long, other, short = prose(1, 60) + ".", prose(2, 30) + ".", "A short intro."
    bodies = {
        f"<h1>Title</h1><p>{short}</p><ul><li>{long}</li><li><p>{other}</p></li></ul><p>End.</p>": ["Title", short, long, other, "End."],
        f"<section id=a><h2>One</h2><p>{long}</p></section><section id=b><h2>Two</h2><p>{other}</p></section>": ["One", long, "Two", other],
        f"<p>{short}</p><table><tr><td>{long}</td><td>7</td></tr></table><blockquote><p>{other}</p></blockquote>": [short, long, "7", other],
        f"<div id=a><p>{long}</p></div><div id=b><p>{other}</p></div>": [long, other],
    }
    for body, want in bodies.items():
        page = f"<html><body><nav>Home</nav><{around}>{body}</{around}><footer>End</footer></body></html>"
        assert page_text.main_text(page).split("\n") == want


def test_main_text_inside_named_wrappers_and_forms():
    text, note = prose(1, 40) + ".", prose(2, 9) + "."
    aside = f'<div class="site-footer"><p>{note}</p></div><form><p>Search</p></form><ul id=comments><li class=comment><article>{note}</article></ul>'
    for start in (
        '<body class="no-sidebar">', '<body class="menu">', '<div class="content has-sidebar">', '<article class="post comments-open">',
        '<article class="related">', "<form id=page>", "<form><article>", '<div class="widget"><form><main>', '<div class="banner"><div>',
    ):
        assert page_text.main_text(f"{start}<h1>Title</h1><p>{text}</p>{aside}") == f"Title\n{text}"
    for tag in ("article", "div"):
        assert page_text.main_text(f"<div class=ad>{text}</div><{tag}><p>{note} {note}</p></{tag}>") == f"{note} {note}"
    for page in ("<form><p>Name</p><p>Password</p></form>", "<div class=menu><p>Home</p></div>"):
        assert page_text.main_text(page) == ""


def test_secrets_in_patterns_and_assignments(spark):
    # Made-up credentials.
    texts = [
        'x = 1\nPASSWORD: "hunter22"', "password: token: abcdefg", "AKIA" + "Q7" * 8, "0af" * 8, None, "",
        'DEFAULT = "qV9_x7Lm2Zt8"\ndb.pwd = DEFAULT\nname = "plain words here"',
    ]
    got = [r.spans for r in secret_scan.scan_secrets(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["assign:6:25", "", "access:0:20", "hex:0:24", "", "", "literal:11:23"]


@pytest.mark.parametrize("start", [
    'config["password"] = ', "$db['main']['password']=", "password: str = ", "db_password: Optional[str] = ", "let password: &'static str = ",
    "const password: string | null = ", "var password string = ", 'settings["password"]: str = ',
])
def test_secrets_behind_brackets_and_types(start):
    secret = "hunter2hunter"  # made up
    text = f'{start}"{secret}"\n'
    assert ("literal", len(start) + 1, len(start) + 1 + len(secret)) in secret_scan.find_secrets(text)
    named = f'DEFAULT = "{secret}"\n{start}DEFAULT\n'
    assert ("literal", 11, 11 + len(secret)) in secret_scan.find_secrets(named)
    assert not secret_scan.assigned_secrets(f'config["password"] == "{secret}"')


def test_secrets_read_as_tokens():
    # Made-up credentials.
    cases = {
        'pwd = "ab\\"cd9XyZ12"': ['ab\\"cd9XyZ12'], 'pwd = """ab"cd9XyZ12"""': ['ab"cd9XyZ12'], "it's pwd: 'ab9cd9XyZ12'": ["ab9cd9XyZ12"],
        "passphrase = 'correct horse battery staple'": ["correct horse battery staple"], 'pwd = "please enter your password"': [],
        'login(user="me", pwd=b"ab9cd9XyZ12")': ["ab9cd9XyZ12"], '{"pwd": "ab9cd9XyZ12", "n": 1}': ["ab9cd9XyZ12"], 'pwd == "ab9cd9XyZ12"': [],
        "pwd: Dict[str, str] = 'ab9cd9XyZ12'": ["ab9cd9XyZ12"], "db_pwd: ab9cd9XyZ12\nn: 1": ["ab9cd9XyZ12"], "http://host/pwd:8080": [],
    }
    for text, want in cases.items():
        assert [text[a:b] for a, b in secret_scan.assigned_secrets(text)] == want, text


def test_secret_patterns_equal_plain_matching():
    """The spans of the three patterns against a search that tries every start and end."""
    rng = random.Random(4)
    parts = ["token", "Secret", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA" + "Z9" * 8, "AKIA", "0af1" * 6, "abc", "x", "\n", "F00", "é", "password"]

    def run(text, at, letters):
        end = at
        while end < len(text) and text[end] in letters:
            end += 1
        return end

    value = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"

    def assigned(text, at):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at : at + len(name)].lower() == name:
                end = at + len(name)
                end = run(text, end + (text[end : end + 1] in ("'", '"') and text[end : end + 1] != ""), " ")
                if text[end : end + 1] not in (":", "=") or end >= len(text):
                    return None
                end = run(text, end + 1, " ")
                end += text[end : end + 1] != "" and text[end] in "'\""
                last = run(text, end, value)
                return (last, last - end >= 6) if last > end else None
        return None

    def plain(text):
        found, at = [], 0
        while at < len(text):
            hit = assigned(text, at)
            if hit and hit[1]:
                found.append(("assign", at, hit[0]))
            at = hit[0] if hit else at + 1
        for kind, start, letters, least in (("access", "AKIA", value[:26] + "0123456789", 20), ("hex", "", "0123456789abcdef", 24)):
            at = 0
            while at < len(text):
                end = run(text, at + len(start), letters) if text.startswith(start, at) else at
                if end - at >= least:
                    found.append((kind, at, end))
                at = end if end > at + len(start) else at + 1
        return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))

    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert [s for s in secret_scan.find_secrets(text) if s[0] != "literal"] == plain(text), text


def test_secret_scan_takes_any_text_in_linear_time(spark):
    units = ["a", '"', '\\"', "'", "a=", '"""\\', "password ", " ", "[a:", "key=abcdefgh;"]
    start = time.monotonic()
    for unit in units:
        secret_scan.find_secrets(unit * (500_000 // len(unit)) + "=x")
    assert time.monotonic() - start < 30
    assert secret_scan.scan_secrets(table(spark, []).withColumn("spans", F.lit(1))).count() == 0


def test_languages_and_quality_on_texts_kept_apart(spark):
    sounds = {"en": ("th", "ing", "ed", "wh"), "de": ("sch", "ung", "ei", "cht"), "fr": ("eau", "que", "oi", "ment"), "es": ("ción", "ado", "ñ", "os")}
    rng = random.Random(1)
    say = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=2)) for _ in range(40))
    rows = [(i, say(lang), lang) for i, lang in enumerate(list(sounds) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs, F.col("doc_id") % 3 != 0)
    got = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows)
    assert [model.predict(t)[0] for t in (None, "", "12 34!")] == ["und"] * 3

    texts = [prose(i, 60).capitalize() + "." if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 60).split()) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    docs = table(spark, [*texts, None, ""])
    fitted = quality.fit_quality_model(docs, labels, F.col("doc_id") % 4 != 2)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, fitted).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(2, 240, 4))
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    nothing = quality.fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, nothing).collect()} == {0.5}


def test_language_with_short_texts_only_is_learned(spark):
    rows = [(i, prose(i, 30), "en") for i in range(30)] + [(40 + i, t, "de") for i, t in enumerate(("schlicht", "wichtig", "gewicht"))]
    rows += [(50, "ja", "en"), (51, "12 34", "fr"), (52, "", "es"), (53, None, "es")]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(x for langs in model.members.values() for x in langs) == ["de", "en"]
    assert model.predict("schicht wicht")[0] == "de" and model.predict(prose(99, 20))[0] == "en"


def test_quality_scores_follow_the_share_of_good_labels(spark, monkeypatch):
    """The sample takes as many texts of either class, yet the scores of texts that tell nothing lean to the larger one."""
    monkeypatch.setattr(quality, "SAMPLE_TEXTS", 40)
    docs = table(spark, [prose(i, 50) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(400)], "doc_id long, quality int")
    scores = [r.score for r in quality.score_quality(docs, quality.fit_quality_model(docs, labels)).collect()]
    assert 0.8 < sum(scores) / len(scores) < 0.97


def test_empty_tables_and_clashing_columns(spark):
    clashing = table(spark, ["A text of words.", None]).withColumns({c: F.lit("x") for c in ("pieces", "decoded", "exact", "score", "lang_pred", "found")})
    model = quality.fit_quality_model(clashing, spark.createDataFrame([], "doc_id long, quality int"))
    speech = language.fit_language_model(clashing)
    for operator in (
        lambda d: pieces.encode_texts(d, model_file()), lambda d: quality.score_quality(d, model), lambda d: language.predict_languages(d, speech),
        secret_scan.scan_secrets, repeated_lines.remove_repeated_lines, lambda d: similar_texts.similar_text_groups(d, 5, 80),
    ):
        assert operator(clashing).count() == 2
        assert operator(clashing.limit(0)).count() == 0
    assert language.fit_language_model(clashing.limit(0)).predict("words") == ("und", 0.0)


def test_pipeline_stages_keep_columns_and_take_empty_tables(spark, tmp_path):
    texts = [*odd_texts(), "l1 a\nl2 b\nl3 c\nl4 d"]
    docs = table(spark, texts).select("doc_id", "text", "lang", "source", "n_chars")
    docs = docs.union(docs.where("doc_id = 0"))  # a repeated row
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(0, prose(2, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept) == [0, 4, 6, 7, 8, 9, 11, 12, 13, 14]
    assert 12 not in [r.doc_id for r in corpus_pipeline.uncontaminated_documents(spark, docs, str(tmp_path)).collect()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
