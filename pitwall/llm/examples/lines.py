"""Synthetic texts with each line labelled as content or boilerplate."""

from __future__ import annotations

from pitwall.llm.examples.prose import ProseGenerator

_STOCK_LINES = (
    "Skip to content",
    "Log in or sign up",
    "Accept cookies",
    "Privacy policy",
    "All rights reserved.",
    "Read more",
    "Share this page",
    "Please enable JavaScript to view this page.",
    "Subscribe to our newsletter!",
    "Click here to continue.",
)


def generate_labelled_texts(
    count: int = 400, seed: int = 0
) -> list[tuple[str, list[bool]]]:
    """Generate ``(text, is_content)`` rows with one label per line.

    Content and boilerplate lines alternate in runs.
    """
    prose, rows = ProseGenerator(seed), []
    for _ in range(count):
        lines, labels, is_content = [], [], prose.chance(0.6)
        for _ in range(prose.randint(1, 3)):
            generate_line = (
                _content if is_content else prose.choice(_BOILERPLATE_GENERATORS)
            )
            run = [
                generate_line(prose)
                for _ in range(prose.randint(1, 8 if is_content else 5))
            ]
            run += run[-1:] * (0 if is_content else prose.choice((0, 0, 0, 2)))
            lines += run
            labels += [is_content] * len(run)
            is_content = not is_content
        rows.append(("\n".join(lines), labels))
    return rows


def _content(prose: ProseGenerator) -> str:
    words = prose.paragraph().split()
    if prose.chance(0.25):
        number = prose.randint(1, 10**6)
        extra_token = prose.choice(
            (f"{number}", f"{number}%", f"({number})", f"x = {number}", "A&B", "EU")
        )
        words.insert(prose.randrange(len(words)), extra_token)
    text = " ".join(words)
    if prose.chance(0.04):
        return "".join(chr(0x4E00 + prose.randrange(2000)) for _ in text[::3]) + "。"
    if len(words) > 8 and prose.chance(0.2):
        return text.lower().translate(str.maketrans("", "", ".,?!"))
    return text


def _menu_item(prose: ProseGenerator) -> str:
    return prose.title(1, 3).title()


def _stock_line(prose: ProseGenerator) -> str:
    return prose.choice(
        (*_STOCK_LINES, f"© {prose.randint(1995, 2030)} {prose.title(1, 3)}")
    )


def _delimited_line(prose: ProseGenerator) -> str:
    separator = prose.choice((" | ", " | ", " > ", " / ", " - ", " :: ", " * "))
    return separator.join(prose.sentence(2, 40).split())


def _markup_line(prose: ProseGenerator) -> str:
    symbols = (prose.choice("#*$%&~^=@") * prose.randint(1, 3) for _ in range(40))
    return " ".join(word + symbol for word, symbol in zip(prose.words(1, 40), symbols))


def _uppercase_line(prose: ProseGenerator) -> str:
    return (prose.choice(("", "!", "!!!")) + " ").join(
        prose.sentence(2, 40).upper().split()
    )


def _keyword_stuffed_line(prose: ProseGenerator) -> str:
    return " ".join(
        word
        for word in prose.sentence(1, 4).split()
        for _ in range(prose.randint(3, 20))
    )


def _numeric_line(prose: ProseGenerator) -> str:
    return " ".join(f"{prose.uniform(0, 999):.2f}" for _ in range(prose.randint(2, 20)))


def _url_line(prose: ProseGenerator) -> str:
    return " ".join(
        f"https://{word}.example/{prose.getrandbits(40):x}"
        for word in prose.words(1, 6)
    )


_BOILERPLATE_GENERATORS = (
    _menu_item,
    _stock_line,
    _delimited_line,
    _markup_line,
    _uppercase_line,
    _keyword_stuffed_line,
    _numeric_line,
    _url_line,
)
