"""Synthetic labelled pages for bootstrapping an extraction model when no hand-labelled data is available.

Each page surrounds a generated article with boilerplate (menus, notices, adverts, forms and comments) in one of three
markup styles: semantic tags, descriptive class names, or neither. The words are random because the model ignores them.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from upswell.llm.batches import Batches, map_batches
from upswell.llm.html_features import SECTION_TAGS, SECTION_KEYWORDS

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]


def generate_example_pages(
    spark: SparkSession, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages with their ``html`` and ground-truth ``main_text``."""

    def generate_batches(batches: Batches) -> Batches:
        for batch in batches:
            html, main_text = zip(
                *[
                    _PageGenerator(f"{seed}-{page_id}").page()
                    for page_id in batch["id"].to_pylist()
                ]
            )
            yield pa.record_batch({"html": html, "main_text": main_text})

    return map_batches(
        spark.range(count), generate_batches, "html string, main_text string"
    )


class _PageGenerator:
    def __init__(self, seed: str) -> None:
        self._random = Random(seed)
        self._manner = self._random.choice(["semantic", "named", "bare"])
        self._paragraph_form = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br>"]
        )
        self._main: list[str] = []
        self._in_article = False

    def page(self) -> tuple[str, str]:
        header = self._some(notice=0.3, header=0.6, menu=0.9, advert=0.4, form=0.1)
        main_column = (
            self._some(menu=0.2, notice=0.1)
            + self._article()
            + self._some(social=0.2, advert=0.2, comment=0.5)
        )
        if self._chance(0.5):
            main_column = self._wrap("content", main_column, "main")
        columns = [main_column, self._some(sidebar=0.6)]
        self._random.shuffle(columns)
        body = (
            header
            + self._nest("".join(columns))
            + self._some(form=0.2, advert=0.2, footer=0.9, notice=0.2)
        )
        return f"<html><body>{self._nest(body)}</body></html>", "\n".join(self._main)

    def _article(self) -> str:
        self._in_article = True
        title = (
            self._kept(self._random.choice(["h1"] * 6 + ["h2"]), self._line())
            if self._chance(0.9)
            else ""
        )
        if title and self._manner == "semantic" and self._chance(0.25):
            title = f"<header>{title}</header>"
        body = "".join(
            self._passage()
            for _ in range(self._random.choice([1, 1, 2, 3, 4, 6, 9, 14]))
        )
        if self._chance(0.3):
            body = self._wrap("content", body, "section")
        article = (
            title + self._some(social=0.1) + body + self._marked("footer", "comment")
        )
        self._in_article = False
        return (
            self._wrap("content", article, "article") if self._chance(0.9) else article
        )

    def _passage(self) -> str:
        draw = self._random.random()
        count = self._random.randint(2, 4)
        if draw < 0.08:
            return (
                self._kept(self._random.choice(["h2", "h3", "h4"]), self._words(1, 7))
                + self._paragraph()
            )
        if draw < 0.14:
            items = "".join(self._kept("li", self._line()) for _ in range(count))
            return _wrap_in_tag(self._random.choice(["ul", "ol"]), items)
        if draw < 0.17:
            cells = "".join(
                self._kept(self._random.choice(["td", "th"]), self._words(1, 4))
                for _ in range(count)
            )
            return f"<table><tr>{cells}</tr></table>"
        if draw < 0.23:
            return _wrap_in_tag(
                self._random.choice(["blockquote", "section", "div", "figure"]),
                self._paragraph(),
            )
        if draw < 0.27:
            return self._kept(
                self._random.choice(["blockquote", "pre", "figcaption", "dd"]),
                self._line(),
            )
        return self._paragraph() + self._marked(
            "advert", "sidebar", "form", "notice", "menu"
        )

    def _paragraph(self) -> str:
        text = (
            self._line()
            if self._chance(0.25)
            else self._prose(8) if self._chance(0.9) else self._words(10, 90)
        )
        self._main.append(text)
        words = text.split()
        if self._chance(0.25) and len(words) > 2:
            link_start = self._random.randrange(len(words) - 2)
            words[link_start : link_start + 2] = [
                _render_link(" ".join(words[link_start : link_start + 2]))
            ]
        return self._paragraph_form.format(" ".join(words))

    def _kept(self, tag: str, text: str) -> str:
        self._main.append(text)
        return _wrap_in_tag(tag, text)

    def _marked(self, *sections: str) -> str:
        """Occasionally render one of ``sections``, but only if the markup style distinguishes it from the article."""
        return (
            self._some(**{self._random.choice(sections): 0.2})
            if self._manner != "bare"
            else ""
        )

    def _some(self, **section_probs: float) -> str:
        return "".join(
            self._wrap(section, self._inside(section))
            for section, prob in section_probs.items()
            if self._chance(prob)
        )

    def _inside(self, section: str) -> str:
        def generate_text() -> str:
            return self._random.choice(
                [self._prose(2), _wrap_in_tag("p", self._prose(4)), self._line()]
            )

        def generate_comment() -> str:
            inner_html = _wrap_in_tag(
                "div", _render_link(self._words(1, 2))
            ) * self._chance(0.6) + _wrap_in_tag("p", self._prose(5))
            return (
                self._wrap("content", inner_html, "article")
                if self._chance(0.3)
                else _wrap_in_tag("div", inner_html)
            )

        heading = _wrap_in_tag(
            self._random.choice(["h2", "h3", "h4"]), self._words(1, 3)
        ) * self._chance(0.6)
        match section:
            case "menu" | "social":
                return self._links(2) if self._chance(0.85) else self._line()
            case "header":
                site_name = self._words(1, 3)
                site_title = _wrap_in_tag(
                    self._random.choice(["h1", "div"]),
                    self._random.choice([site_name, _render_link(site_name)]),
                )
                return site_title + _wrap_in_tag("p", self._line())
            case "footer":
                return (
                    self._links(2) * self._chance(0.5)
                    + "&copy; " * self._chance(0.7)
                    + generate_text()
                )
            case "sidebar":
                return heading + self._random.choice(
                    [self._links(9), generate_text(), generate_text() + self._links(9)]
                )
            case "form" | "notice":
                return (
                    generate_text()
                    + f"<input><button>{self._words(1, 2)}</button>" * self._chance(0.6)
                )
            case "comment":
                return heading + "".join(
                    generate_comment() for _ in range(self._random.randint(1, 5))
                )
            case _:
                return (
                    _render_link(self._line()) if self._chance(0.4) else generate_text()
                )

    def _wrap(self, section: str, inner_html: str, tag: str | None = None) -> str:
        semantic_tag = tag or SECTION_TAGS.get(section, [None])[0]
        if self._manner == "semantic" and semantic_tag and self._chance(0.85):
            return _wrap_in_tag(semantic_tag, inner_html)
        use_generic_class = self._manner == "bare" or (
            not self._in_article and self._chance(0.2)
        )
        class_name = (
            "box"
            if use_generic_class
            else self._random.choice(SECTION_KEYWORDS[section])
        )
        tag = self._random.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _nest(self, inner_html: str) -> str:
        return self._random.choice(
            ["{}", "{}", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>"]
        ).format(inner_html)

    def _links(self, max_words: int) -> str:
        links = [
            _render_link(self._words(1, max_words))
            for _ in range(self._random.randint(2, 6))
        ]
        return (
            _wrap_in_tag("ul", "".join(_wrap_in_tag("li", link) for link in links))
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _prose(self, max_sentences: int) -> str:
        return " ".join(
            self._words(4, 22) + "."
            for _ in range(self._random.randint(1, max_sentences))
        )

    def _line(self) -> str:
        return self._words(1, 12) + "." * self._chance(0.5)

    def _words(self, min_words: int, max_words: int) -> str:
        syllable_counts = self._random.choices(
            [1, 2, 3, 4], k=self._random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._random.choices(_SYLLABLES, k=count))
            for count in syllable_counts
        ).capitalize()

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _wrap_in_tag(tag: str, inner_html: str) -> str:
    return f"<{tag}>{inner_html}</{tag}>"


def _render_link(text: str) -> str:
    return f'<a href="/">{text}</a>'
