"""Synthetic web pages labelled with their main text.

Each page is built from randomly chosen components in one of three markup styles: semantic tags,
descriptive class names, or bare ``div`` elements with no semantic hints.
"""

from __future__ import annotations

from collections.abc import Callable

from pitwall.llm.examples.prose import ProseGenerator

_STYLES = ("semantic", "named", "bare")
# Maps each page component to its semantic tag and a typical class name.
_PARTS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "main-menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad-slot"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ("section id=comments", "comment-list"),
    "footer": ("footer", "page-footer"),
    "article": ("article", "post-body"),
    "main": ("main", "content"),
}
_NOTICES = (
    "We use cookies to improve this site.",
    "Subscribe to our newsletter.",
    "Log in to save this page.",
    "By staying you accept the privacy policy.",
)


def generate_labelled_pages(count: int = 600, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` rows. Blocks in ``main_text`` are separated by blank lines."""
    prose = ProseGenerator(seed)
    return [
        _PageWriter(prose, _STYLES[index % len(_STYLES)]).page()
        for index in range(count)
    ]


class _PageWriter:
    def __init__(self, prose: ProseGenerator, style: str) -> None:
        self._prose, self._style = prose, style
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        prose = self._prose
        title = self._content("h1", prose.title(1, 12)) if prose.chance(0.85) else ""
        body = "".join(self._passage() for _ in range(prose.choice((1, 1, 2, 3, 5, 8))))
        article = title + body if prose.chance(0.2) else self._article(title, body)
        top = self._some(
            self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        bottom = self._some(
            self._advert,
            self._teasers,
            self._comments,
            self._sidebar,
            self._form,
            self._footer,
        )
        inner_html = top + article + bottom if prose.chance(0.85) else article
        return f"<html><body>{inner_html}</body></html>", "\n\n".join(self._main_text)

    def _article(self, title: str, body: str) -> str:
        prose = self._prose
        if prose.chance(0.4):
            body = f"<div>{body}</div>"
        if self._style != "bare" and prose.chance(0.5):
            body += "".join(
                f"<div>{self._passage()}{self._passage()}</div>" for _ in range(2)
            )
        if self._style != "bare" and prose.chance(0.4):
            body += self._some(self._teasers, self._sidebar, self._form, self._advert)
            body += self._some(self._comments, self._footer)
        if prose.chance(0.25):
            return title + self._part("article", body)
        return self._part(prose.choice(("article", "article", "main")), title + body)

    def _some(self, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._prose.chance(0.5))

    def _part(self, name: str, inner_html: str) -> str:
        tag, css_class = _PARTS[name]
        start_tags = {
            "semantic": tag,
            "named": f'div class="{css_class}"',
            "bare": "div",
        }
        start_tag = start_tags[self._style]
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def _content(self, tag: str, text: str, link_text: str = "") -> str:
        self._main_text.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def _passage(self) -> str:
        prose = self._prose
        has_markup_hints = self._style != "bare"
        parts = [
            self._content("p", prose.paragraph(), prose.title(1, 5) * prose.chance(0.2))
        ]
        if prose.chance(0.15):
            parts.append(self._content(prose.choice(("h2", "h3")), prose.title()))
            parts.append(
                self._content(
                    prose.choice(("p", "blockquote", "pre")), prose.paragraph()
                )
            )
        if prose.chance(0.1):
            outer_tag, item_tag = prose.choice((("ul", "li"), ("table", "td")))
            items = "".join(
                self._content(item_tag, prose.title())
                for _ in range(prose.randint(2, 5))
            )
            parts.append(f"<{outer_tag}>{items}</{outer_tag}>")
        if prose.chance(0.04):
            parts.append(self._content("p", f"{prose.title(3, 20)} cookies."))
        if has_markup_hints and prose.chance(0.06):
            parts.append(self._content("p", "", prose.title(2, 8)))
        if has_markup_hints and prose.chance(0.08):
            parts.append(self._advert())
        return "".join(parts)

    def _links(self, max_words: int) -> str:
        prose = self._prose
        links = [
            f'<a href="/">{prose.title(1, max_words)}</a>'
            for _ in range(prose.randint(2, 7))
        ]
        if prose.chance(0.3):
            return f"<p>{' | '.join(links)}</p>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _header(self) -> str:
        site_name = self._prose.title(1, 5)
        tag = self._prose.choice(("h1", "div"))
        if self._style == "bare" or self._prose.chance(0.4):
            site_name = f'<a href="/">{site_name}</a>'
        return self._part(
            "header", f"<{tag}>{site_name}</{tag}><p>{self._prose.title(2, 8)}</p>"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _notice(self) -> str:
        text = f"<p>{self._prose.choice(_NOTICES)} {self._prose.sentence()}</p>"
        return (
            f"<div>{text}</div>"
            if self._prose.chance(0.3)
            else self._part("notice", text)
        )

    def _advert(self) -> str:
        prose = self._prose
        text = prose.choice(("Advertisement: ", "Sponsored: ", "")) + prose.sentence(
            2, 16
        )
        return self._part(
            "advert", text + f' <a href="/">{prose.title(1, 3)}</a>' * prose.chance(0.5)
        )

    def _sidebar(self) -> str:
        about = f"<p>{self._prose.paragraph()}</p>" * self._prose.chance(0.4)
        return self._part(
            "sidebar", f"<h3>{self._prose.title(1, 3)}</h3>{about}{self._links(8)}"
        )

    def _teasers(self) -> str:
        return f"<div><h3>{self._prose.title(1, 3)}</h3>{self._links(10)}</div>"

    def _form(self) -> str:
        fields = f"<label>{self._prose.title(1, 2)}</label><input><button>Send</button>"
        return self._part("form", f"<p>{self._prose.sentence(3, 12)}</p>{fields}")

    def _comments(self) -> str:
        prose = self._prose
        comments = [
            f'<div><p><a href="/">{prose.title(1, 2)}</a> says:</p><p>{prose.paragraph()}</p></div>'
            for _ in range(prose.randint(1, 5))
        ]
        heading = f"<h3>{len(comments)} comments</h3>" * prose.chance(0.7)
        return self._part("comments", heading + "".join(comments))

    def _footer(self) -> str:
        return self._part(
            "footer", f"{self._links(2)}<p>© {self._prose.sentence(2, 14)}</p>"
        )
