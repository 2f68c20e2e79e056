"""Labelled pages on which the extraction of main text is trained.

The layouts are written by hand after common site designs, and all text in them is made up.  An element with the bare attribute
``main`` holds main text, one with ``other`` does not; what lies inside inherits the label.  Of ``{a|b}`` one is
chosen for each page, so that names, and the lack of telling names, vary.
"""

from __future__ import annotations

import random
import re

_NAMES = {
    "MENU": "{nav|menu|navbar|navigation|main-menu|topnav|site-nav|breadcrumb|breadcrumbs|tabs|toc|pagination|c1|x}",
    "TOP": "{header|site-header|masthead|top|topbar|page-header|branding|logo|search|c2|x}",
    "BOTTOM": "{footer|site-footer|bottom|copyright|colophon|legal|page-footer|imprint|c3|x}",
    "SIDE": "{sidebar|side|aside|widget|widgets|related|recommended|more|rail|right-column|trending|popular|tags|author-bio|see-also|c4}",
    "AD": "{ad|ads|advert|advertisement|ad-slot|sponsored|sponsor|promo|promotion|banner|adsense|teaser|ad-box|partner|commercial}",
    "NOTICE": "{cookie|cookies|cookie-notice|consent|gdpr|notice|alert|notification|popup|modal|overlay|newsletter|subscribe|paywall|message|warning|disclaimer|privacy}",
    "COMMENTS": "{comments|comment-list|discussion|responses|replies|disqus|reader-comments|feedback|reviews|respond}",
    "COMMENT": "{comment|reply|response|comment-body|comment-text|review|x}",
    "SHARE": "{share|social|sharing|follow|toolbar|buttons|actions|print|share-bar}",
    "MAIN": "{article|content|main|post|entry|story|entry-content|post-body|article-body|main-content|text|story-text|page-content|c5|x}",
    "BOX": "{wrapper|container|page|row|inner|layout|site|c6|x}",
}
_PARTS = {
    "@menu": ["<nav><ul>@links</ul></nav>", '<div class="MENU"><ul>@links</ul></div>', '<div id="MENU">@anchors</div>', '<ul class="MENU">@links</ul>', '<nav class="MENU">@anchors</nav>'],
    "@top": ["<header>@short</header>", '<div class="TOP"><h1>@short</h1><p>@short</p></div>', '<header class="TOP"><h2>@short</h2>@menu</header>', '<div id="TOP">@short</div>', ""],
    "@bottom": ["<footer>&copy; @short &middot; @text</footer>", '<div class="BOTTOM"><p>&copy; @text</p></div>', '<footer id="BOTTOM"><p>@text</p><ul>@links</ul></footer>', '<div id="BOTTOM">@text</div>'],
    "@side": ['<aside><h3>@short</h3><p>@text</p></aside>', '<div class="SIDE"><h2>@short</h2><ul>@links</ul></div>', '<div id="SIDE"><p>@text</p><p>@text</p></div>', '<aside class="SIDE">@text</aside>', ""],
    "@ad": ['<!-- ad --><div class="AD">@text</div>', '<div id="AD"><p>@text</p></div>', '<section class="AD"><h4>@short</h4><p>@text</p></section>', '<p class="AD">@text</p>', ""],
    "@notice": ['<div class="NOTICE">@text</div>', '<div id="NOTICE"><p>@text</p><button>@short</button></div>', '<div class="NOTICE" role="{alert|dialog}"><h3>@short</h3><p>@text</p></div>', "<dialog open><p>@text</p></dialog>", ""],
    "@form": ["<form><label>@short</label><input><button>@short</button></form>", '<form class="{search|login|signup|contact}"><p>@text</p><input></form>', "<form><fieldset><legend>@short</legend><p>@text</p></fieldset></form>", ""],
    "@share": ['<div class="SHARE">@anchors</div>', '<ul class="SHARE">@links</ul>', "", ""],
    "@comments": ['<section id="COMMENTS"><h2>@short</h2><div class="COMMENT"><p>@text</p></div><div class="COMMENT"><p>@text</p><p>@text</p></div>@form</section>',
                  '<div class="COMMENTS"><ul><li class="COMMENT"><p>@text</p></li><li class="COMMENT">@text</li></ul></div>',
                  '<ol class="COMMENTS"><li><article class="COMMENT"><header>@short</header><p>@text</p></article></li></ol>', "", ""],
    "@body": ["<h1>@short</h1><p>@text</p>@more", "<h1>@short</h1><p><b>@text<br><p>@text</p>@more", "<header><h1>@short</h1></header><p>@text</p>@more", "<h2>@short</h2>@text<br><br>@text@more", "<p>@text</p>@more",
              "<p>@text</p>", "<p>@text</p>@inside@inside", "<h1>@short</h1>@inside<p>@text</p>"],
    "@more": ["<p>@text</p>@more", "<p>@text</p><p>@text</p>@more", "<h2>@short</h2><p>@text</p>@more", "<ul><li>@text</li><li>@short</li></ul>@more", "<blockquote><p>@text</p></blockquote>@more",
              "<table><tr><th>@short</th><td>@short</td></tr></table><p>@text</p>", "<figure><figcaption>@text</figcaption></figure><p>@text</p>", "<div><p>@text</p></div>", "@inside<p>@text</p>@more",
              "@inside@more", "@inside@more", "@inside", "", "", ""],
    "@inside": ["@ad", "@share", "@side", "@notice", "@form", "@menu", "@comments"],
    "@links": ["<li><a href='#'>@word</a></li><li><a href='#'>@word</a></li>@links", "<li><a href='#'>@short</a></li>@links", "<li><a href='#'>@word</a></li>", "<li><a href='#'>@word</a></li>"],
    "@anchors": ["<a href='#'>@word</a> | <a href='#'>@word</a>", "<a href='#'>@short</a> <a href='#'>@word</a> @anchors", "<a href='#'>@word</a>"],
}
#: Parts for inside the main text, which are no part of it.
_INSIDE = re.compile(r"^((?:<!--.*?-->)?<\w+)")
LAYOUTS = [
    "<body>@menu@ad<article main>@body</article>@bottom</body>",
    "<body>@notice@top@menu@ad<article main>@body</article>@side@comments@bottom</body>",
    "<body>@top@menu<main><article main>@body</article>@comments</main>@side@bottom</body>",
    '<body><div class="BOX">@top@menu<div class="MAIN" main>@body</div>@side@ad@bottom</div>@notice</body>',
    '<body>@top<div id="BOX"><div id="MAIN" main>@body</div>@comments@side</div>@bottom</body>',
    '<body>@menu<div class="BOX"><div class="BOX"><section class="MAIN" main>@body</section>@ad</div>@side</div>@form@bottom</body>',
    "<body>@notice@top<main main>@body</main>@ad@side@bottom</body>",
    '<body>@menu@ad<h1 main>@short</h1><div class="MAIN" main>@body</div>@share@comments@form@bottom</body>',
    "<body main>@body</body>",
    '<body>@top@menu@side<div main><p>@text</p><p>@text</p>@more</div>@bottom</body>',
    '<body>@ad@menu<article class="MAIN" main>@body<aside other>@text</aside><p>@text</p></article>@form@comments@bottom',
    '<body><table><tr><td>@menu</td><td main>@body</td><td>@side</td></tr></table>@bottom</body>',
]
_CHOICE = re.compile(r"\{([^{}]*)\}")
_PART = re.compile(r"@[a-z]+")
_NAME = re.compile("|".join(_NAMES))


def _sentence(made: random.Random) -> str:
    words = ["".join(made.choices("aeiounrstldmhgéü", k=made.randint(1, 12))) for _ in range(made.choice((1, 3, 8, 15, 25)))]
    return " ".join(words).capitalize() + made.choice((".", ".", ".", "!", "?"))


def _fill(part: str, made: random.Random) -> str:
    if part == "@word":
        return _sentence(made).split()[0].strip(".!?")
    if part == "@short":
        return " ".join(_sentence(made).split()[:made.randint(1, 8)])
    if part == "@text":
        return " ".join(_sentence(made) for _ in range(made.choice((1, 1, 2, 4, 9))))
    filled = _PART.sub(lambda x: _fill(x[0], made), made.choice(_PARTS[part]))
    return _INSIDE.sub(r"\1 other", filled) if part == "@inside" else filled


def labelled_pages(pages: int = 600, seed: int = 7) -> list[str]:
    """Pages of all layouts in turn, with their labels in the markup."""
    made = random.Random(seed)
    built = []
    for i in range(pages):
        page = _PART.sub(lambda x: _fill(x[0], made), LAYOUTS[i % len(LAYOUTS)])
        page = _NAME.sub(lambda x: _NAMES[x[0]], page)
        built.append(_CHOICE.sub(lambda x: made.choice(x[1].split("|")), page))
    return built
