"""Replace personal data by surrogates of the same kind.

E-mail and network addresses, telephone and card numbers, secrets and names of
people are found in every text. Each distinct value gets one keyed surrogate:
equal values stay equal across the corpus, different values stay different, and
a surrogate never equals a value that the corpus holds. Numbers keep their
layout and check digit, names their gender, script and letter case.

The distinct values are a table of their own. Surrogates that clash are drawn
again there until none does, and a join takes them back to the texts.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rehome.llm.bloom import join_few
from rehome.llm.staging import free_name, stage

#: Common given names by script and gender. They tell names from other capitalised words, and
#: surrogates are drawn from them. Names that are also common words or places are left out.
GIVEN_NAMES = {
    ("latin", "female"):
        "Agnes Alice Alicia Amanda Amy Ana Andrea Angela Anita Anja Ann Anna Anne Annie Antonia Astrid Barbara Beatriz "
        "Birgit Brenda Brigitte Camille Carla Carmen Carol Caroline Catherine Cecilia Charlotte Chloé Christina "
        "Christine Claire Clara Claudia Cristina Cynthia Deborah Denise Diana Donna Dorothy Elena Elisabeth Elizabeth "
        "Ellen Emily Emma Erika Eva Evelyn Fatima Fiona Francesca Françoise Gabriela Giulia Hannah Heather Heidi Helen "
        "Helga Inés Ingrid Irene Isabel Isabelle Jane Janet Jennifer Jessica Joan Johanna Josefina Judith Julia Julie "
        "Karen Katharina Katherine Kathleen Kelly Kimberly Laura Linda Lisa Lucia Lucía Magdalena Manon Margaret Maria "
        "María Marie Marta Martina Mary Megan Melissa Michelle Monica Monika Mónica Nancy Natalia Nathalie Nicole "
        "Nora Olivia Pamela Patricia Paula Petra Pilar Rachel Rebecca Renate Rosa Ruth Sabine Samantha Sandra Sara "
        "Sarah Sharon Silvia Simone Sofia Sofía Sophie Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Valentina "
        "Valérie Vanessa Yvonne",
    ("latin", "male"):
        "Adam Ahmed Alain Alan Albert Alberto Alejandro Alexander Alfred Alfonso Ali Andrew Andreas Andrés Anthony "
        "Antoine Antonio Arthur Benjamin Bernard Bernd Brian Bruno Carl Carlos Charles Christopher Claude Daniel David "
        "Dennis Diego Dieter Donald Douglas Edward Eduardo Emil Enrique Eric Ernst Fabian Felix Fernando Florian "
        "Francesco Francisco François Franz Friedrich Gary George Georg Gérard Giovanni Giuseppe Gregory Guillaume "
        "Günter Hans Harold Heinrich Helmut Henri Henry Hugo Ian Ignacio Ivan Jacques James Jan Jason Javier Jean "
        "Jeffrey Jerry João Joachim Joe Johann John Jonathan Jorge José Joseph Joshua Juan Jürgen Karl Kenneth Kevin "
        "Klaus Larry Laurent Louis Luca Lucas Luis Lukas Manuel Marco Mark Markus Martin Matthew Matthias Michael "
        "Michel Miguel Mohamed Mohammed Muhammad Nicholas Nicolas Oliver Olivier Oscar Otto Pablo Patrick Paul Pedro "
        "Peter Philip Philippe Pierre Rafael Ralph Raymond Raúl Ricardo Richard Robert Roberto Roger Ronald Rudolf "
        "Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Thomas Timothy Tobias Uwe Walter Werner "
        "Wilhelm William Wolfgang",
    ("cyrillic", "female"):
        "Александра Алина Алла Анастасия Анна Валентина Валерия Виктория Галина Дарья Евгения Екатерина Елена "
        "Елизавета Зинаида Ирина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана "
        "Ольга Полина Светлана София Тамара Татьяна Юлия",
    ("cyrillic", "male"):
        "Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Вячеслав "
        "Геннадий Георгий Григорий Денис Дмитрий Евгений Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита "
        "Николай Олег Павел Пётр Роман Сергей Степан Юрий",
}
#: Forms of address that introduce a name, with the gender that they tell.
TITLES = {"Mr": "male", "Mrs": "female", "Ms": "female", "Miss": "female", "Herr": "male", "Frau": "female",
          "Monsieur": "male", "Madame": "female", "Mme": "female", "Señor": "male", "Señora": "female", "Sr": "male",
          "Sra": "female"}
GENDER = {name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names.split()}

EMAIL = re.compile(r"[\w.+-]*\w@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
NUMBERS = re.compile(r"""
    (?P<address>(?<![\w.])(?<!ersion[ ])(?<!elease[ ])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d))
  | (?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\w)
      | (?<!\w)\(\d{3}\)[ ]?\d{3}[.-]\d{4}(?!\w) | (?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-]))
  | (?P<card>(?<![\w.-])(?!(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])(?:[01]\d|2[0-3])(?:[0-5]\d){2}(?![\w-]))\d(?:[ -]?\d){12,18}(?![\w-]))
  | (?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<secret>(?<![\w-])(?=[A-Za-z_-]{0,40}\d)[\w-]{32,}(?![\w-]))""", re.VERBOSE | re.ASCII)
#: Country calling codes have one to three digits, told apart by how they begin.
CALLING_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})")
CAPITAL = "[A-ZÀ-ÖØ-ÞЀ-Я%s]" % "".join(c for c in map(chr, range(0x100, 0x250)) if c.isupper())
#: Small words inside a name, as in "Ana de la Cruz".
PARTICLES = "(?:(?:bin|da|de|del|den|der|di|dos|du|la|las|los|van|von) ){0,3}"
#: One more part of a name: an initial, or a word that may be hyphenated or begin like "O'Brien".
NAME_PART = re.compile(rf" {PARTICLES}(?:{CAPITAL}\.(?!\w)|((?:{CAPITAL}['’])?{CAPITAL}[^\W\d_]+(?:-{CAPITAL}[^\W\d_]+)*))")
#: Quick searches for the places where the patterns above can match at all.
DIGITS = re.compile(r"\d+(?:[ .()-]{1,3}\d+)*", re.ASCII)
CAPITALS = re.compile(rf"({CAPITAL}\w+(?:-{CAPITAL}\w+)*)(\.?)(?= {PARTICLES}{CAPITAL})")
VOWELS, CONSONANTS = {"latin": "aeiou", "cyrillic": "аеиоу"}, {"latin": "bdfgklmnprstv", "cyrillic": "бвгдзклмнпрст"}


def _numbers(text: str) -> Iterator[tuple[int, int, str]]:
    """Matches of ``NUMBERS``, looked for in words with digits and between digits close to each other."""
    end = 0
    for digits in DIGITS.finditer(text):
        start = digits.start()
        if digits.end() <= end:
            continue
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = digits.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        for m in NUMBERS.finditer(text, start, end):
            yield m.start(), m.end(), m.lastgroup


def _names(text: str) -> Iterator[tuple[int, int, str]]:
    """The parts of every full name: all capitalised words after a form of address or a common given name."""
    end = 0
    for first in CAPITALS.finditer(text):
        start, word = first.start(), first[1]
        title, given = TITLES.get(word), GENDER.get(word.split("-")[0])
        if start < end or not (title or given and not first[2]) or text[start - 1:start].isalnum():
            continue
        at, parts = first.end(), []
        while (part := NAME_PART.match(text, at)) and part[1] not in TITLES:
            at = part.end()
            if part[1]:
                parts.append(part)
        if at == first.end():
            continue
        end = at
        if not title:
            yield start, first.end(), f"{given} name"
        for i, part in enumerate(parts):
            gender = GENDER.get(part[1].split("-")[0]) or (title if i == 0 and len(parts) > 1 else None)
            yield *part.span(1), f"{gender} name" if gender else "surname"


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every value found, in order and without overlaps.

    A name is found by a form of address or a common given name before another
    capitalised word. Its parts are separate values, so that a person called by
    one of them later, in capitals too, remains the same.
    """
    found = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)] if "@" in text else []
    found += _numbers(text)
    names = {}
    for start, end, kind in _names(text):
        found.append((start, end, kind))
        name = text[start:end]
        for written in (name, name.capitalize() if name.isupper() else name.upper()):
            names.setdefault(written, kind)
    if names:
        again = re.compile(r"\b(?:%s)\b" % "|".join(map(re.escape, sorted(names, key=len, reverse=True))))
        found += [(*m.span(), names[m[0]]) for m in again.finditer(text)]
    found.sort(key=lambda e: (e[0], -e[1]))
    kept, end = [], 0
    for entity in found:
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def _luhn(digits: list[int]) -> int:
    """The digit that the last one must be for the card number to pass its check."""
    return -sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits[:-1]))) % 10


class _Draw:
    """Numbers that depend on the key, the kind, the value and the attempt only."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        self.seed = hmac.new(key, f"{kind}\0{value}\0{attempt}".encode("utf-8", "replace"), hashlib.sha256).digest()
        self.state, self.block = 0, 0

    def below(self, n: int) -> int:
        if self.state < n << 32:
            self.block += 1
            self.state = int.from_bytes(hashlib.sha256(self.seed + self.block.to_bytes(8, "big")).digest(), "big")
        self.state, drawn = divmod(self.state, n)
        return drawn


def _word(draw: _Draw, length: int, script: str = "latin") -> str:
    letters = CONSONANTS[script], VOWELS[script]
    return "".join(letters[i % 2][draw.below(len(letters[i % 2]))] for i in range(length))


def plain_form(value: str, kind: str) -> str:
    """What two ways to write the same value have in common: neither case nor separators."""
    if kind in ("phone", "card"):
        return ("+" if value[0] == "+" else "") + "".join(c for c in value if c.isdigit())
    return value if kind in ("secret", "address") else value.lower()


def written_like(plain: str, value: str, kind: str) -> str:
    """A surrogate in plain form, in the layout and case of ``value``."""
    if kind in ("phone", "card"):
        digits = iter(plain.lstrip("+"))
        return "".join([next(digits, "") if c.isdigit() else c for c in value] + [*digits])
    if kind == "email" or kind.endswith("name"):
        return plain.upper() if value.isupper() else plain[0].upper() + plain[1:] if value[0].isupper() else plain
    return plain


def surrogate(value: str, kind: str, key: bytes, attempt: int = 0) -> str:
    """A replacement of the same kind and layout; another ``attempt`` gives another one.

    Values that differ only in layout or case have replacements that do, too.
    """
    return written_like(plain_surrogate(plain_form(value, kind), kind, key, attempt), value, kind)


def plain_surrogate(value: str, kind: str, key: bytes, attempt: int = 0) -> str:
    """The plain form of the replacement for a value in plain form.

    After eight attempts the layout may grow, as few values of it may be left;
    network addresses then come from the IPv6 range for documentation.
    """
    draw, longer = _Draw(key, kind, value, attempt), attempt // 8
    if kind.endswith("name"):
        script = "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "latin"
        if kind == "surname":
            name = _word(draw, max(4, len(value)) + longer, script)
        else:
            names = GIVEN_NAMES[script, kind.split()[0]].split()
            name = names[draw.below(len(names))] + (_word(draw, 1 + attempt, script) if attempt > 3 else "")
        return name.lower()
    if kind == "email":
        local = "".join(str(draw.below(10)) if c.isdigit() else _word(draw, 1) if c.isalpha() else c
                        for c in value.split("@")[0])
        return f"{local}{_word(draw, longer)}@{_word(draw, 5)}{draw.below(10)}.example.{value.rpartition('.')[2]}"
    if kind == "address":
        if longer:
            return str(ipaddress.IPv6Address((0x20010DB8 << 96) + draw.below(1 << 96)))
        return str(ipaddress.IPv4Address((10 << 24) + draw.below(1 << 24)))
    hexadecimal = kind == "secret" and re.fullmatch(r"[0-9a-fA-F]+", value)
    letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"
    out, keep = [], 1 if kind == "card" else len(CALLING_CODE.match(value)[0]) if value.startswith("+") else 0
    for i, c in enumerate(value):
        if i < keep or not c.isalnum():
            out.append(c)
        elif c.isdigit():
            out.append(str(draw.below(10)))
        else:
            letter = letters[draw.below(len(letters))]
            out.append(letter.upper() if c.isupper() else letter)
    if kind == "card":
        before = [int(c) for c in value if c.isdigit()]
        if before[-1] == _luhn(before):
            out[-1] = str(_luhn([int(c) for c in out if c.isdigit()]))
    return "".join(out) + "".join(str(draw.below(10)) for _ in range(longer))


def _entities(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "value": v} for k, v in dict.fromkeys(
        (kind, plain_form(text[a:b], kind)) for a, b, kind in find_entities(text))] for text in texts], dtype=object)


def _replace(texts: pd.Series, values: pd.Series, surrogates: pd.Series) -> pd.DataFrame:
    rows = []
    for text, olds, news in zip(texts, values, surrogates):
        new, parts, at = dict(zip(olds, news)), [], 0
        entities = find_entities(text)
        for start, end, kind in entities:
            value = text[start:end]
            parts += [text[at:start], written_like(new[plain_form(value, kind)], value, kind)]
            at = end
        rows.append(("".join([*parts, text[at:]]), len(entities)))
    return pd.DataFrame(rows, columns=["text", "n_replaced"])


def assign_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """``(value, surrogate)`` for distinct ``(kind, value)``, one surrogate each and none used twice; all in plain form.

    Where surrogates clash, the smallest value keeps its own and the others draw
    again, as do all whose surrogate is itself a value to be replaced.
    """

    def drawn(df: DataFrame, attempt: int) -> DataFrame:
        @pandas_udf("string")
        def draw(old: pd.Series, kind: pd.Series) -> pd.Series:
            return pd.Series([plain_surrogate(v, k, key, attempt) for v, k in zip(old, kind)], dtype=object)

        return df.withColumn("surrogate", draw("value", "kind"))

    # A word may be a given name in one text and a surname in another; it stays one value.
    values = stage(values.groupBy("value").agg(F.min("kind").alias("kind")), "personal_values")
    settled, waiting, attempt = None, values, 0
    while True:
        new = stage(drawn(waiting, attempt), "surrogates")
        free = new.join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        if settled is not None:
            free = free.join(settled.select("surrogate"), "surrogate", "left_anti")
        winners = free.groupBy("surrogate").agg(F.min("value").alias("value"))
        won = stage(winners.select("value", "surrogate"), "surrogates_settled")
        settled = won if settled is None else settled.union(won)
        waiting = stage(new.drop("surrogate").join(won, "value", "left_anti"), "surrogates_waiting")
        if waiting.isEmpty():
            return settled
        attempt += 1


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col``, and ``n_replaced``, the number of places changed.

    Texts without personal data are not shuffled and stay as they are, NULL and
    empty ones included. Repeated rows get equal results. The same key gives the
    same surrogates as long as the corpus holds the same values; without the key
    they can't be traced back. An existing column ``n_replaced`` is replaced.
    """
    text_key, found = free_name(docs, "_text_key"), free_name(docs, "_found")
    entities = pandas_udf(_entities, "array<struct<kind string, value string>>")
    replace = pandas_udf(_replace, "text string, n_replaced long")
    columns = [c for c in docs.columns if c != "n_replaced" or c == text_col]
    keyed = docs.select(*columns, F.xxhash64(text_col).alias(text_key))
    mentions = keyed.where(F.col(text_col).isNotNull()).select(text_key, F.explode(entities(text_col)).alias("e"))
    mentions = stage(mentions.select(text_key, "e.kind", "e.value").distinct(), "personal_mentions")
    surrogates = assign_surrogates(mentions.select("kind", "value"), key)
    by_text = mentions.select(text_key, "value").distinct().join(surrogates, "value").groupBy(text_key).agg(
        F.collect_list(F.struct("value", "surrogate")).alias(found))
    joined = join_few(keyed, stage(by_text, "personal_replacements"), text_key)
    same = joined.where(F.col(found).isNull()).select(*columns, F.lit(0).cast("long").alias("n_replaced"))
    changed = joined.where(F.col(found).isNotNull()).withColumn(
        found, replace(text_col, F.col(f"{found}.value"), F.col(f"{found}.surrogate")))
    return same.union(changed.select(*[F.col(f"{found}.text").alias(c) if c == text_col else c for c in columns],
                                     f"{found}.n_replaced"))
