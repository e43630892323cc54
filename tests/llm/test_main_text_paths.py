"""The scores of tag paths decide what is main text."""
import random

import numpy as np
import pytest

from corpus_rows import prose
from posturelab.llm import main_text


def sentences(seed, n):
    rnd = random.Random(seed)
    return " ".join(prose(seed * 100 + i, rnd.randint(6, 12)).capitalize() + ", " + prose(seed * 100 + i + 50, 5) + "." for i in range(n))


def page(seed, wrap):
    """A page of a menu, a teaser, an article and a closing line, without telling names."""
    parts = [sentences(seed + i, 3 + i % 3) for i in range(6)]
    menu = "<div><ul>" + "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in prose(seed, 8).split()) + "</ul></div>"
    body = f"<h1>{prose(seed, 5)}</h1>" + "".join(f"<p>{p}</p>" for p in parts)
    text = " ".join([prose(seed, 5), *parts])
    return f"<html><body>{menu}<div>{prose(seed + 9, 4)}.</div>{wrap.format(body)}<div><span>{prose(seed, 3)}</span></div></body></html>", text


@pytest.mark.parametrize("wrap", ["{}", "<div>{}</div>", "<section><div>{}</div></section>"])
def test_articles_without_telling_names(wrap):
    for seed in range(20):
        html, text = page(seed, wrap)
        assert main_text.main_text(html) == text


def test_shuffled_scores_spoil_the_result(monkeypatch):
    pages = [page(seed, "<article>{}</article>") for seed in range(30)]
    assert all(main_text.main_text(html) == text for html, text in pages)
    scores, rng = main_text.path_scores, np.random.default_rng(1)
    monkeypatch.setattr(main_text, "path_scores", lambda found: rng.permutation(scores(found)))
    assert sum(main_text.main_text(html) == text for html, text in pages) < 10
