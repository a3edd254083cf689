"""Page text, chat formatting and the corpus pipeline."""

from __future__ import annotations

import html
import os
import re
import time

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import rows
from zonelake.llm import chat, pages


def article(page):
    found = re.search(r"<article>(.*?)</article>", page or "", re.S)
    parts = re.split(r"</?(?:p|h1)>", found[1]) if found else []
    plain = [" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "br" in x else "", x)).split()) for x in parts]
    return "\n".join(p for p in plain if p)


def test_article_text(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "odd", "pages.parquet"))
    want = sorted((r.page_id, article(r.html)) for r in table.collect())
    assert sorted(rows(pages.extract_text(table).select("page_id", "text"))) == want


def test_wrapper_drops_what_all_pages_share(spark):
    made = [(k, f"http://a.example/{k}", f"<body><div id=x>Our site</div><h1>T{k}</h1><p>one {k}<p>two &amp; {k}"
                f"<div class='comments'><p>nice {k}</div><script>var a='<p>'</script></body>") for k in range(10)]
    made += [(90, None, None), (91, "odd", ""), (92, "http://a.example/", "<p>" * 2000 + "deep"), (92, "http://a.example/", "<p>" * 2000 + "deep")]
    got = sorted(rows(pages.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).select("page_id", "text")))
    assert got == [(k, f"T{k}\none {k}\ntwo & {k}") for k in range(10)] + [(90, ""), (91, ""), (92, "deep"), (92, "deep")]
    assert pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_tree_matching_keeps_order():
    page, reference = "1 a\n2 p\n2 d\n3 p\n2 p", "1 a\n2 d\n3 p\n3 p\n2 p"
    assert pages.align(page, reference) == (0, -1, 1, 2, 4)


def plain_gain(page, reference):
    """The most elements that can match, by trying every order-keeping choice of children."""
    (labels, children), (other_labels, other_children) = pages._tree(page), pages._tree(reference)

    def gain(own, others):
        if not own or not others:
            return 0
        a, b = own[0], others[0]
        both = 1 + gain(children[a], other_children[b]) + gain(own[1:], others[1:]) if labels[a] == other_labels[b] else 0
        return max(both, gain(own[1:], others), gain(own, others[1:]))

    return gain(children[-1], other_children[-1])


def test_alignment_matches_as_many_elements_as_possible():
    random = np.random.default_rng(2)
    for _ in range(150):
        trees = []
        for _ in range(2):
            depth, lines = 0, []
            for _ in range(random.integers(1, 9)):
                depth = int(random.integers(1, depth + 2))
                lines.append(f"{depth} {'pd'[random.integers(2)]}")
            trees.append("\n".join(lines))
        slots = pages.align(*trees)
        used = [s for s in slots if s >= 0]
        assert len(used) == len(set(used)) == plain_gain(*trees)


def test_many_and_deep_elements_are_aligned_in_bounded_time():
    began = time.process_time()
    wide = pages.align("\n".join(["1 a", *["2 p", "2 d"] * 3000]), "\n".join(["1 a", *["2 d", "2 p"] * 3000]))
    deep = pages.align("\n".join(f"{k} d" for k in range(1, 3000)), "\n".join(["1 p", *[f"{k} d" for k in range(1, 3000)]]))
    assert sum(s >= 0 for s in wide) == 6000 and sum(s >= 0 for s in deep) == 2999
    assert time.process_time() - began < 60


def test_wrapper_decides_before_names_do(spark):
    # Made-up hosts. First: bodies outside the article element. Second: titles in headers, class names of running text.
    # Third: one constant box among few or many paragraphs. Fourth: a box deep inside the page.
    box = "<section><b>Join us</b> today</section>"
    made = [("a", k, f"<article>Teaser {k}</article><div><p>Body {k}</p></div>{box}", f"Teaser {k}\nBody {k}") for k in range(9)]
    made += [("b", k, f"<article><header class='entry-header'><h1>Title {k}</h1></header><p class='related work'>Work {k}</p>"
                      f"<div class='comments'>Nice {k}</div></article>", f"Title {k}\nWork {k}") for k in range(9)]
    made += [("c", k, "<main>" + "".join(f"<p>{k} {n}</p>" for n in range(10 * k)) + box + "".join(f"<p>{k} x {n}</p>" for n in range(12 * k)) + "</main>",
              "\n".join([f"{k} {n}" for n in range(10 * k)] + [f"{k} x {n}" for n in range(12 * k)])) for k in range(9)]
    made += [("d", k, "<div>" * 100 + f"{box}<p>Deep {k}</p>", f"Deep {k}") for k in range(9)]
    table = spark.createDataFrame([(n, f"http://{host}.example/{k}", page) for n, (host, k, page, _) in enumerate(made)], "page_id long, url string, html string")
    got = dict(rows(pages.extract_text(table).select("page_id", "text")))
    assert got == {n: text for n, (*_, text) in enumerate(made)}


def test_escaping_is_reversible(spark):
    # Texts made up to imitate control strings and escapes.
    made = ["\\:<|end|>\\", "<s></s><<SYS>>[INST]\\\\:<</SYS>>", "<\\:|end|>$1", "", "<|text|><|turn|>", "<<|end|>|end|>"]
    got = rows(spark.createDataFrame([(t,) for t in made], "t string").select("t", chat.escape(F.col("t")), chat.unescape(chat.escape(F.col("t")))))
    assert all(back == text and not re.search(r"<\|\w+\|>|</?s>|\[/?INST\]", escaped) for text, escaped, back in got)


def test_best_branches_of_reply_trees(spark):
    made = [(1, 1, None, "user", "q", 0.5), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9), (1, 4, 3, "user", None, 0.5),
            (2, 1, 9, None, "x", None)] + [(3, k, k - 1 if k else None, "user", str(k), 0.0) for k in range(21)]
    trees = spark.createDataFrame(made, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = {(r.tree_id, r.branch): [(t.role, t.text) for t in r.turns] for r in chat.format_chats(trees, 2).withColumn("turns", chat.read_chat(F.col("formatted"))).collect()}
    assert got == {(1, 1): [("user", "q"), ("assistant", "good"), ("user", "")], (1, 2): [("user", "q"), ("assistant", "bad")],
                   (2, 1): [("", "x")], (3, 1): [("user", str(k)) for k in range(21)]}


def test_conversations_read_back(spark, data_dir):
    turns = spark.read.parquet(os.path.join(data_dir, "odd", "conversations.parquet"))
    assert chat.chat_digests(turns).agg(F.sum("n_turns")).first()[0] == turns.count()
    assert chat.chat_digests(turns.limit(0)).count() == 0


def test_pipeline_stages_take_effect(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "odd")
    docs, sizes = spark.read.parquet(os.path.join(root, "documents.parquet")), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, root), "test")
        sizes.append(docs.count())
        assert docs.columns == columns or stage is corpus_pipeline.encode
    assert 1000 > sizes[0] > sizes[1] > sizes[2] == sizes[3] == sizes[4] > 700
    assert docs.where(F.size("ids") != F.col("n_tokens")).isEmpty()
