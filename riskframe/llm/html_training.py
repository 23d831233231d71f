"""Training of the HTML block labeller on generated pages.

``python -m riskframe.llm.html_training`` writes the weights file anew. Most
pages are put together from common site parts (menus, notices, adverts,
sidebars, forms, comments, footers) around and inside an article, with random
words, so that the labeller learns from structure and from the stock phrases
of site furniture, not from any subject. The others hold little more than the
article and no names that tell its parts apart.
"""

from __future__ import annotations

import random

import numpy as np

from riskframe.llm.html_blocks import WIDTH, block_features, page_blocks
from riskframe.llm.html_text import WEIGHTS, Weights, label_pages, mirrored, run_direction, sigmoid

UNITS = 16
PAGES = 12000
EPOCHS = 12
PLAIN_SHARE = 0.25
SYLLABLES = "an be ci do er fa gi ho in ja ko le mi no or pe qua re si to un ver wi xo ya zu th sch ou é ñ ß".split()

# Class and id names per part of a page, and stock phrases found there.
FURNITURE = {
    "menu": ("nav menu navbar navigation breadcrumb breadcrumbs topnav tabs links", "Home|About|Contact|News|Sports|Next page|Menu|Skip to content"),
    "header": ("header masthead banner topbar logo site-header branding", "Welcome|Sign in|Log in|Search this site|Your daily news"),
    "notice": ("cookie notice consent alert cookie-banner gdpr notification popup modal overlay paywall", "We use cookies to improve your experience.|Accept all|By continuing you agree to our terms.|You have free articles left."),
    "advert": ("ad ads advert advertisement sponsored promo ad-slot banner-ad sponsor promotion", "Advertisement|Sponsored|Buy now|Special offer, 50% off!"),
    "sidebar": ("sidebar aside widget related popular trending recommended side-bar more tags", "Most read|Related articles|You may also like|Trending now|Tags"),
    "form": ("form newsletter subscribe signup search login contact-form subscription", "Enter your email|Subscribe to our newsletter|Submit|Name|Sign up"),
    "comments": ("comments comment reply discussion responses disqus comment-list replies", "3 comments|Reply|Great article!|Leave a comment|Posted by|Report"),
    "share": ("share social sharing share-buttons follow", "Share this|Tweet|Follow us|Print|Email this"),
    "footer": ("footer copyright legal site-footer bottom colophon disclaimer", "All rights reserved.|Privacy policy|Terms of use|© 2024|Imprint"),
}
TAGS = {"menu": ["nav", "div", "ul"], "header": ["header", "div"], "sidebar": ["aside", "div", "section"], "form": ["form", "div"],
        "footer": ["footer", "div"], "comments": ["section", "div", "ol", "ul"], "notice": ["div", "section", "p"], "advert": ["div", "aside", "section", "p"],
        "share": ["div", "ul"]}
CONTENT = "article content post entry story main post-content entry-content article-body text body-text page-content post-body".split()


class PageMaker:
    """Builds one page; ``article`` holds the texts of its article blocks."""

    def __init__(self, rng: random.Random):
        self.rng, self.article, self.serial = rng, set(), 0

    def words(self, low: int, high: int) -> str:
        return " ".join("".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(self.rng.randint(low, high)))

    def sentence(self, low: int, high: int) -> str:
        """Random words, made unique by a number so that blocks can be told apart."""
        self.serial += 1
        text = f"{self.words(low, high).capitalize()} {self.words(1, 1)}{self.serial}"
        return text + self.rng.choice([".", ".", "", "!!", "###", " |"])

    def names(self, options: str | list[str], chance: float) -> str:
        options = options.split() if isinstance(options, str) else options
        if self.rng.random() > chance:
            return self.rng.choice(["", "", f' class="{self.words(1, 2)}"', f' id="{self.words(1, 1)}1"'])
        extra = self.rng.choice(["", "", " " + self.words(1, 1), " wide", " box"])
        return f' {self.rng.choice(["class", "class", "id"])}="{self.rng.choice(options)}{extra}"'

    def part(self, kind: str) -> str:
        """A part of the page that is not article text."""
        names, phrases = FURNITURE[kind]
        tag = self.rng.choice(TAGS[kind])
        own = tag in ("nav", "footer", "aside", "form") or tag == "header"
        items = []
        for _ in range(self.rng.choice([1, 1, 2, 3, 5, 8])):
            text = self.rng.choice(phrases.split("|")) if self.rng.random() < 0.4 else self.sentence(0, self.rng.choice([2, 8, 30]))
            link = self.rng.random() < (0.9 if kind in ("menu", "sidebar", "share") else 0.2)
            text = f'<a href="/x">{text}</a>' if link else text
            items.append(self.rng.choice(["<p>{}</p>", "<div>{}</div>", "{}<br>"] if kind != "menu" else ["<li>{}</li>"]).format(text))
        body = "".join(items)
        if kind in ("menu", "share") and tag != "ul":
            body = f"<ul>{body}</ul>"
        if kind == "form":
            body += '<input name="q"><button>Go</button>'
        if kind in ("sidebar", "comments", "form") and self.rng.random() < 0.5:
            body = f"<h3>{self.sentence(1, 3)}</h3>" + body
        return f"<{tag}{self.names(names, 0.4 if own else 1.0)}>{body}</{tag}>"

    def paragraph(self) -> str:
        kind = self.rng.choice(["p"] * 9 + ["h2", "h3", "blockquote", "li", "pre", "div", "td"])
        text = self.sentence(*self.rng.choice([(0, 0), (0, 2), (3, 4), (3, 12), (5, 40), (10, 90)]))
        self.article.add(" ".join(text.split()))
        if self.rng.random() < 0.15:
            first, _, rest = text.partition(" ")
            text = self.rng.choice([f"<b>{first}</b> {rest}", f"<a href=x>{first}</a> {rest}", f"<b>{text}<br>"])
        return {"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(kind, f"<{kind}>{text}</{kind}>")

    def plain_page(self) -> str:
        """A page of little but its article: no names that tell its parts apart, few or no parts around it."""
        rng = self.rng
        blocks = "".join(self.paragraph() for _ in range(rng.choice([1, 1, 2, 2, 3, 5, 9])))
        if rng.random() < 0.4:
            title = self.sentence(1, 9)
            self.article.add(" ".join(title.split()))
            blocks = f"<h1>{title}</h1>" + blocks
        for tag in rng.choice([[], ["div"], ["div"], ["div", "div"], ["main"], ["section"], ["article"]]):
            blocks = f"<{tag}{self.names([], 0.0)}>{blocks}</{tag}>"
        before = self.part(rng.choice(["menu", "header", "notice"])) if rng.random() < 0.25 else ""
        after = self.part(rng.choice(["footer", "form", "comments", "sidebar"])) if rng.random() < 0.35 else ""
        page = before + blocks + after
        return rng.choice(["<html><body>{}</body></html>", "<html><head><title>x</title></head><body>{}</body></html>", "{}"]).format(page)

    def page(self) -> str:
        rng = self.rng
        if rng.random() < PLAIN_SHARE:
            return self.plain_page()
        around = lambda kinds, most: "".join(self.part(k) for k in rng.choices(kinds, k=rng.randint(0, most)))
        tag = rng.choice(["article", "article", "article", "main", "div", "section"])
        blocks = [self.paragraph() for _ in range(rng.choice([1, 2, 3, 5, 8, 12, 25]))]
        if rng.random() < 0.8:
            title = self.sentence(1, 9)
            self.article.add(" ".join(title.split()))
            blocks.insert(0, f"<h1>{title}</h1>")
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            blocks.insert(rng.randint(1, len(blocks)), self.part(rng.choice(["advert", "share", "sidebar", "form", "notice"])))
        if rng.random() < 0.15:
            blocks.append(self.part("comments"))
        body = f"<{tag}{self.names(CONTENT, 0.4 if tag in ('article', 'main') else 1.0)}>{''.join(blocks)}</{tag}>"
        before = around(["menu", "menu", "header", "notice", "advert", "form"], 4)
        after = around(["sidebar", "comments", "share", "advert", "form", "notice", "footer"], 4)
        if rng.random() < 0.3:
            wrap = rng.choice(["wrapper", "container", "page", "site", "layout"])
            body = f'<div class="{wrap}">{body}{after}</div>'
            after = ""
        end = self.part("footer") if rng.random() < 0.8 else ""
        return f"<html><head><title>x</title></head><body>{before}{body}{after}{end}</body></html>"


def generated_pages(count: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Block features and 0/1 labels of ``count`` pages."""
    pages = []
    for k in range(count):
        maker = PageMaker(random.Random(seed * 1_000_003 + k))
        blocks = page_blocks(maker.page())
        pages.append((block_features(blocks), np.array([b.text in maker.article for b in blocks], np.float32)))
    return pages


def direction_gradients(inputs: np.ndarray, outer: np.ndarray, weights: Weights, side: str) -> Weights:
    """Gradients of one LSTM by backpropagation through time; ``outer`` is the gradient at its hidden states."""
    recurrent = weights[f"{side}_recurrent"]
    steps, pages, units = outer.shape
    gates = inputs @ weights[f"{side}_input"] + weights[f"{side}_bias"]
    hidden, cell = np.zeros((steps + 1, pages, units), np.float32), np.zeros((steps + 1, pages, units), np.float32)
    active = np.empty((steps, 4, pages, units), np.float32)
    for t in range(steps):
        z = (gates[t] + hidden[t] @ recurrent).reshape(pages, 4, units).transpose(1, 0, 2)
        active[t, :3], active[t, 3] = sigmoid(z[:3]), np.tanh(z[3])
        cell[t + 1] = active[t, 0] * cell[t] + active[t, 1] * active[t, 3]
        hidden[t + 1] = active[t, 2] * np.tanh(cell[t + 1])
    change = np.empty_like(gates)
    back_hidden, back_cell = np.zeros((pages, units), np.float32), np.zeros((pages, units), np.float32)
    for t in range(steps - 1, -1, -1):
        keep, take, give, new = active[t]
        top = outer[t] + back_hidden
        squashed = np.tanh(cell[t + 1])
        back_cell = back_cell + top * give * (1 - squashed ** 2)
        change[t] = np.concatenate([back_cell * cell[t] * keep * (1 - keep), back_cell * new * take * (1 - take),
                                    top * squashed * give * (1 - give), back_cell * take * (1 - new ** 2)], axis=1)
        back_cell, back_hidden = back_cell * keep, change[t] @ recurrent.T
    flat = change.reshape(-1, 4 * units)
    return {f"{side}_input": inputs.reshape(len(flat), -1).T @ flat, f"{side}_bias": flat.sum(0),
            f"{side}_recurrent": hidden[:-1].reshape(-1, units).T @ flat}


def batch_gradients(batch: list[tuple[np.ndarray, np.ndarray]], weights: Weights) -> tuple[Weights, float]:
    """Gradients and mean loss of the block labels of some pages."""
    lengths = np.array([len(y) for _, y in batch])
    steps, n = int(lengths.max()), int(lengths.sum())
    x, y, real = np.zeros((steps, len(batch), WIDTH), np.float32), *np.zeros((2, steps, len(batch)), np.float32)
    for k, (features, labels) in enumerate(batch):
        x[:len(labels), k], y[:len(labels), k], real[:len(labels), k] = features, labels, 1
    turn, page = mirrored(lengths, steps), np.arange(len(batch))
    sides = {"forward": x, "backward": x[turn, page]}
    states = {side: run_direction(xs @ weights[f"{side}_input"] + weights[f"{side}_bias"], weights[f"{side}_recurrent"])
              for side, xs in sides.items()}
    states["backward"] = states["backward"][turn, page]
    logits = x @ weights["direct"] + weights["bias"] + sum(states[s] @ weights[f"{s}_output"] for s in sides)
    error = (sigmoid(logits) - y) * real / n
    gradients = {"direct": np.tensordot(x, error, ((0, 1), (0, 1))), "bias": error.sum()}
    for side, xs in sides.items():
        gradients[f"{side}_output"] = np.tensordot(states[side], error, ((0, 1), (0, 1)))
        outer = error[:, :, None] * weights[f"{side}_output"]
        gradients |= direction_gradients(xs, outer if side == "forward" else outer[turn, page], weights, side)
    loss = float((np.logaddexp(0, np.where(y > 0, -logits, logits)) * real).sum() / n)
    return gradients, loss


def train(pages: list[tuple[np.ndarray, np.ndarray]], units: int = UNITS, epochs: int = EPOCHS, size: int = 48,
          rate: float = 0.01, decay: float = 1e-5, seed: int = 1) -> Weights:
    """Fit the labeller with Adam on pages of block features and labels."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.08, shape).astype(np.float32)
    weights: Weights = {"direct": np.zeros(WIDTH, np.float32), "bias": np.zeros((), np.float32)}
    for side in ("forward", "backward"):
        weights |= {f"{side}_input": draw(WIDTH, 4 * units), f"{side}_recurrent": draw(units, 4 * units),
                    f"{side}_bias": np.repeat(np.array([1, 0, 0, 0], np.float32), units), f"{side}_output": draw(units)}
    mean, square = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    count = 0
    pages = sorted(pages, key=lambda page: len(page[1]))
    batches = [pages[k:k + size] for k in range(0, len(pages), size)]
    for epoch in range(epochs):
        for k in rng.permutation(len(batches)):
            gradients, _ = batch_gradients(batches[k], weights)
            count += 1
            speed = rate * 0.5 * (1 + np.cos(np.pi * count / (epochs * len(batches))))
            for name, gradient in gradients.items():
                gradient = np.clip(gradient, -1, 1) + decay * weights[name]
                mean[name] = 0.9 * mean[name] + 0.1 * gradient
                square[name] = 0.99 * square[name] + 0.01 * gradient ** 2
                step = mean[name] / (1 - 0.9 ** count) / (np.sqrt(square[name] / (1 - 0.99 ** count)) + 1e-7)
                weights[name] = (weights[name] - speed * step).astype(np.float32)
    return weights


def accuracy(pages: list[tuple[np.ndarray, np.ndarray]], weights: Weights) -> float:
    """Share of blocks with the right label."""
    odds = np.concatenate(label_pages([x for x, _ in pages], weights))
    return float(((odds > 0) == np.concatenate([y for _, y in pages])).mean())


if __name__ == "__main__":
    fitted = train(generated_pages(PAGES, seed=1))
    np.savez_compressed(WEIGHTS, **{name: value.astype(np.float16) for name, value in fitted.items()})
    print(f"held-out accuracy {accuracy(generated_pages(500, seed=2), fitted):.4f}")
