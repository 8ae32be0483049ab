"""Token counts against encoding each text by itself and placing its tokens one by one."""

import pytest
import tiktoken

from reviewlens.llm import token_counts


@pytest.mark.parametrize("rule", ["first", "last"])
def test_sections_hold_the_tokens_that_begin_or_end_in_them(spark, rule):
    path = token_counts.default_ranks()
    encoding = tiktoken.Encoding("test", pat_str=token_counts.PATTERN, mergeable_ranks=token_counts.read_ranks(path), special_tokens={})
    rows = [(1, "A title", "First line\n\n\nsecond  line é😀\n"), (2, None, None), (3, "", "body"), (4, "only title", None), (5, "\n", "\n\nx" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, title string, text string")
    got = {r.id: r for r in token_counts.count_tokens(docs, path, ("title", "text"), rule=rule).collect()}
    for key, title, text in rows:
        whole = "\n".join(x for x in (title, text) if x)
        tokens = encoding.encode_ordinary(whole)
        assert got[key].n_tokens == len(tokens) == sum(s.tokens for s in got[key].sections)
        at = in_title = 0
        size = len((title or "").encode()) + bool(title and text)
        for token in tokens:
            end = at + len(encoding.decode_single_token_bytes(token))
            in_title += (at if rule == "first" else end - 1) < size
            at = end
        assert sum(s.tokens for s in got[key].sections if s.field == "title") == in_title
    assert token_counts.count_tokens(docs, path, section="i", rule=rule).where("id = 1").first().n_crossing == 3
