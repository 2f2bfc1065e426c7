"""Synthetic training data for the default extractor: HTML pages assembled from hand-labelled fragments.

In a fragment, `[+40]` is a placeholder for about forty words of main text and `[-7]` for about seven words of
boilerplate. The classifier does not use the words themselves as features, so filler words are sufficient.
"""

import random
import re

_MENU = "<ul>" + '<li><a href="/">[-1]</a></li>' * 3 + "</ul>"
_LINK_BAR = '<a href="/">[-1]</a> <a href="/">[-2]</a> <a href="/">[-1]</a>'
_HEADLINES = '<ul><li><a href="/">[-7]</a></li><li><a href="/">[-9]</a> [-1]</li></ul>'
_REPORT = '<p>[+50]</p><p>[+25] <a href="/">[+3]</a> [+20]</p><p>[+6]</p><h2>[+4]</h2><p>[+70]</p><p>[+2]</p>'

_FRAMES = (
    "<article>{title}{body}</article>",
    "<main><article><header>{title}</header><div>{body}</div></article><div><p>[-20]</p></div></main>",
    "<main>{title}{body}</main>",
    "<main><div>{title}{body}</div><div><h3>[-2]</h3><p>[-15]</p></div></main>",
    "<article>{title}{body}</article><section><h2>[-2]</h2><article><p>[-15]</p></article></section>",
    '<main>{title}<div class="entry-content">{body}</div></main>',
    '<div class="post">{title}{body}</div>',
    '<div id="content"><div>{title}</div>{body}</div>',
    "<div>{title}{body}</div>",
    "<div>{title}<div>{body}</div></div>",
    f"<table><tr><td>{_MENU}</td><td>{{title}}{{body}}</td><td>{_HEADLINES}</td></tr></table>",
)
_TITLES = ("<h1>[+7]</h1>", "<h1>[+3]</h1>", "<h1>[+12]</h1>", "")
_BODIES = (
    _REPORT + "{insert}<p>[+30]</p>",
    """<p>[+20]</p><ul><li>[+4]</li><li>[+9]</li></ul><blockquote>[+18]</blockquote><pre>[+10]</pre>{insert}
    <table><tr><th>[+1]</th><td>[+2]</td></tr></table><p>[+8] <a href="/">[+5]</a> [+6]</p><p>[+35]</p>""",
    f"<p>[+20]</p><section>{_REPORT}</section>{{insert}}<section><h2>[+3]</h2><p>[+30]</p></section>",
    "<h2>[+5]</h2><div><p>[+35]</p></div><div><p>[+90]</p></div>{insert}<div><p>[+8]</p></div>",
    "<div>[+60]</div><div>[+4]</div>{insert}<div>[+45]</div><div>[+15]</div>",
    "[+80]<br>[+40]{insert}",
    "<p>[+12]</p>{insert}",
)
_INSERTS = (
    "",
    "",
    '<div class="ad">[-15]</div>',
    '<div class="newsletter"><h3>[-3]</h3><p>[-25]</p></div>',
    "<aside><p>[-30]</p></aside>",
    f"<div>{_LINK_BAR}</div>",
    '<p><a href="/">[-8]</a></p>',
    _HEADLINES,
)
_BEFORE = (
    f"<header><h1>[-2]</h1><p>[-6]</p>{_MENU}</header>",
    f'<div id="header"><h1><a href="/">[-2]</a></h1></div><nav>{_MENU}</nav>',
    '<div class="cookie-notice"><p>[-28] <a href="/">[-2]</a></p></div>',
    '<div class="banner">[-12]</div>',
    f"<div>{_LINK_BAR}</div>",
    "<div>[-8]</div>",
)
_AFTER = (
    '<div id="comments"><h3>[-2]</h3>'
    + '<div><a href="/">[-2]</a> [-3]<p>[-40]</p></div>' * 2
    + "</div>",
    f"<aside><h3>[-2]</h3><p>[-35]</p>{_HEADLINES}</aside>",
    "<form><p>[-12]</p><label>[-1]</label></form>",
    f"<div><h4>[-2]</h4>{_HEADLINES}</div>",
    "<div><div><p>[-15]</p></div><div><p>[-10]</p></div></div>",
    '<div>[-6] <a href="/">[-2]</a></div>',
    "<footer>[-20]</footer>",
)
_TEXT_PLACEHOLDER = re.compile(r"\[([+-])(\d+)]")


def labelled_pages(count: int = 500) -> list[tuple[str, str]]:
    """Generate a deterministic list of (html, main_text) rows."""
    rng, pages = random.Random(0), []

    def expand_placeholder(match: re.Match) -> str:
        word_count = max(1, round(int(match[2]) * 2 ** rng.uniform(-1.5, 1.5)))
        return " ".join(["kept" if match[1] == "+" else "lost"] * word_count)

    for _ in range(count):
        body = rng.choice(_BODIES).format(insert=rng.choice(_INSERTS))
        article = rng.choice(_FRAMES).format(title=rng.choice(_TITLES), body=body)
        before, after = (
            "".join(part for part in parts if rng.random() < 0.35)
            for parts in (_BEFORE, _AFTER)
        )
        # Omit the article from about 5% of pages.
        html = _TEXT_PLACEHOLDER.sub(
            expand_placeholder, before + article * (rng.random() > 0.05) + after
        )
        pages.append((html, " ".join(re.findall("kept", html))))
    return pages
