"""Replacing personal data and secrets by made-up values of the same kind.

Every detected value is exchanged for another of its own format: digits for digits, vowels for vowels, a woman's name
for a woman's name, Cyrillic for Cyrillic. The exchange is a keyed permutation of all values of that format. So the same value
gets the same surrogate in every document, two values never share one, and none stays as it was; no table of what
was replaced is kept or shuffled. Without the key nobody can undo it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, MapType, StringType, StructField, StructType

from kassa.llm.tables import batches, rows, table

#: Common given names by gender and script, each list a pool whose members stand in for one another.
GIVEN = [
    """
    Abigail Adele Adriana Agnes Agnieszka Aisha Alessandra Alexandra Alice Alicia Alina Alison Amanda Amelia Amina Amy
    Ana Anastasia Andrea Angela Angelika Anita Anja Anke Ann Anna Anne Annette Annika Antonia Astrid Audrey Barbara
    Beata Beatrice Beatriz Bettina Bianca Birgit Brenda Bridget Brigitte Britta Camila Camille Carla Carmen Carol
    Carolina Caroline Catherine Cecilia Chantal Charlene Charlotte Chiara Christa Christina Christine Cindy Claire
    Clara Claudia Concepción Corinna Cornelia Cristina Cynthia Céline Daniela Deborah Debra Denise Diana Diane Dolores
    Donna Doris Dorothy Edith Eleanor Elena Elif Elisa Elisabeth Elizabeth Elke Ella Ellen Emily Emma Erika Esther Eva
    Evelyn Fatima Federica Fiona Francesca Franziska Françoise Frida Gabriela Gabriele Geraldine Gertrud Gisela Giulia
    Gloria Greta Gudrun Hanna Hannah Hannelore Heather Heidi Heike Helen Helena Helga Hélène Ilona Ilse Ines Inge
    Ingrid Irene Irina Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jean Jeanne Jennifer Jessica
    Joan Joanna Johanna Josefina Joyce Juana Judith Judy Julia Julie Juliette Jutta Karen Karin Karolina Katarzyna Kate
    Katharina Kathleen Kathryn Katja Katrin Kelly Kerstin Kimberly Kirsten Lara Larissa Latoya Laura Lea Lena Leonie
    Leticia Lilian Linda Lisa Lorena Lorraine Louise Lucia Lucy Luisa Léa Magdalena Manuela Margaret Margarita Margot
    Maria Marie Marina Marion Marlene Marta Martha Martina Martine Mary Mathilde Małgorzata Megan Mei Melanie Melissa
    Mercedes Mia Michelle Mildred Mireille Miriam Monika Monique Mónica Nadia Nadine Nancy Natalia Natalie Nathalie
    Nicole Nina Nora Olga Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Raquel Rebecca Regina Renate Renee Rita
    Roberta Rosa Rosario Ruth Sabine Sabrina Samantha Sandra Sara Sarah Saskia Sharon Shirley Silke Silvia Simone Sofía
    Sonia Sonja Sophie Stefanie Stephanie Susan Susana Susanne Suzanne Svetlana Sylvia Sylvie Tamara Tanja Tatiana
    Teresa Theresa Tiffany Tina Tracy Ulrike Ursula Valentina Valérie Vanessa Vera Verónica Véronique Wanda Wendy
    Wiebke Ximena Xiomara Yasmin Yolanda Yuki Yvonne Zainab Zoe Zofia Élodie
    """.split(),
    """
    Aaron Abdul Abdullah Abraham Achim Adam Adrian Ahmed Akira Alain Alan Albert Alberto Alejandro Aleksander
    Alessandro Alexander Alexandre Alexis Alfred Alfredo Ali Amit Anders Andreas Andrei Andrew Andrés Anthony Antoine
    Anton Antonio Armando Arnaud Arthur Arturo Axel Baptiste Barry Benjamin Benoît Bernard Bernd Bill Björn Bob Boris
    Brandon Brian Bruce Bruno Bryan Carl Carlos Carsten Charles Chris Christoph Christophe Christopher Claude Clemens
    Colin Craig Cristian Damien Daniel Darren David Dennis Derek Didier Diego Dieter Dietmar Dirk Dmitri Dominic
    Dominik Donald Douglas Dylan Eduardo Edward Edwin Emanuel Emil Emilio Emmanuel Enrique Eric Erich Erik Ernesto
    Ernst Esteban Ethan Eugene Fabian Felipe Felix Fernando Florian Francesco Francisco Frank Franz François Fred
    Frederick Friedrich Frédéric Gabriel Gareth Gary Georg George Gerald Gerardo Gerhard Gilbert Giovanni Giuseppe
    Gonzalo Gordon Graham Gregor Gregory Guido Guillaume Guillermo Gustavo Gérard Hans Harald Harold Harry Hartmut
    Hassan Hector Heiko Heinrich Heinz Helmut Henri Henry Herbert Hermann Hiroshi Holger Horst Howard Hugo Ian Ibrahim
    Ignacio Igor Ingo Isaac Ivan Jack Jacob Jacques Jaime Jakob James Jan Jason Javed Javier Jeff Jeffrey Jens Jeremy
    Jerry Jesse Jim Joachim Jochen Joe Joel Johann Johannes John Jonas Jonathan Jorge Josef Joseph Joshua José Juan
    Jules Julian Julien Julio Justin Jérôme Jörg Jürgen Kai Karl Karsten Keith Kenji Kenneth Kevin Klaus Krzysztof Kurt
    Kyle Lars Laurent Lawrence Leon Leonard Leonardo Lorenzo Louis Luca Lucas Luis Lukas Luke Lutz Manfred Manuel Marc
    Marcel Marco Marcos Marcus Mario Mark Markus Martin Mathias Mathieu Matteo Matthew Matthias Maurice Max Maxime
    Maximilian Mehmet Michael Michel Miguel Mike Mikhail Mohamed Mohammed Moritz Muhammad Mustafa Nathan Neil Nicholas
    Nick Nicolas Niels Nigel Nikolai Noah Norbert Norman Oliver Olivier Omar Oscar Oskar Otto Pablo Paolo Pascal
    Patrick Paul Pavel Pedro Peter Philip Philipp Philippe Phillip Pierre Piotr Rafael Rainer Raj Rajesh Ralf Ralph
    Ramón Raymond Raúl Reinhard René Ricardo Richard Robert Rodrigo Roger Roland Rolf Roman Ronald Rudolf Russell Ryan
    Salvador Samuel Sanjay Scott Sean Sebastian Sebastián Serge Sergei Sergio Siegfried Simon Stefan Stephan Stephen
    Steve Steven Stuart Stéphane Sven Takashi Terry Theo Theodor Thierry Thomas Thorsten Théo Tim Timothy Tobias Todd
    Tom Tomasz Tony Torsten Travis Trevor Udo Ulrich Umberto Uwe Vicente Victor Vincent Vladimir Volker Walter Wei
    Werner Wilhelm William Wolfgang Xavier Yann Yannick Yusuf Yves Zachary Zoltan Álvaro Ángel Étienne
    """.split(),
    """
    Александра Алина Алиса Алла Алёна Анастасия Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина
    Дарья Диана Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Кира Кристина Ксения Лариса Лидия
    Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга Полина Раиса Римма Светлана София Софья Тамара
    Татьяна Ульяна Фаина Эльвира Юлия Яна
    """.split(),
    """
    Александр Алексей Анатолий Андрей Антон Аркадий Артём Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий
    Владимир Владислав Всеволод Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор Захар Иван
    Игорь Илья Кирилл Константин Лев Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён
    Сергей Станислав Степан Тимофей Тимур Фёдор Юрий Яков Ярослав
    """.split(),
]
GIVEN_AT = {name: (k, at) for k, pool in enumerate(GIVEN) for at, name in enumerate(pool)}
#: Titles that announce a name.
TITLES = r"Mrs|Mr|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Mme|Señora|Señor|Sra|Sr|Господин|Госпожа|господин|госпожа"
#: What people write before a full name that has no title.
OPENINGS = ["name is ", "ame: ", "Dear ", "igned by ", "Regards, ", "regards, ", "Sincerely, ", "Name ist ", "Ich heiße ", "ich heiße ", "m'appelle ", "me llamo ", "Me llamo ", "nombre es ", "зовут "]
#: Letters that may stand in for one another.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "äöü", "àèìòù", "âêîôû", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
PLACE = {c: (a, k) for a in ALPHABETS for k, c in enumerate(a)}

#: How access keys of well-known services start.
KEY_STARTS = ["AKIA", "ASIA", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "AIza"]

#: Words that make a place, a paper or an institution of the name before them, and those that do so to the name after them.
NAMED_AFTER = """Street Road Avenue Lane Drive Square Boulevard Bridge Park Station Airport University College School Hospital Church
Museum Foundation Institute Library Chronicle Times Post Herald Tribune County City Island Bay River Lake Mountain Valley Award Prize""".split()
PLACE_STARTS = ("San ", "Santa ", "São ", "Saint ", "St. ", "Sankt ", "Port ", "Fort ", "Mount ", "Lake ", "Rue ", "Calle ")

CAPITAL = f"[{''.join(c for c in map(chr, range(0x530)) if c.isupper())}]"  # Latin, Greek and Cyrillic
_NAME = rf"{CAPITAL}[^\W\d_]+(?:-{CAPITAL}[^\W\d_]+)?"
_FULL = rf"{_NAME}(?: {CAPITAL}\.){{0,2}} {_NAME}"  # with initials between
PATTERNS = [(kind, re.compile(pattern)) for kind, pattern in [
    ("secret", r"(?i:(?<![^\W_])(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)([\w+/.-]{8,}[\w+/])"),
    ("key", rf"(?:{'|'.join(map(re.escape, KEY_STARTS))})([A-Za-z\d_-]{{12,}})"),
    ("email", r"(?<![\w.+-])([\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8})"),
    ("address", r"(\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)"),
    ("address", r"(?<![\w:.])([23Ff][\da-fA-F]{3}(?::[\da-fA-F]{0,4}){1,6}(?::[\da-fA-F]{1,4}|::))(?!\w|:[\da-fA-F:])"),
    # of the United States, Brazil, Russia, Britain, Italy, France and Spain
    ("identity", r"(?<![\w.-])(?<!\d )(\d{3}-\d\d-\d{4}|\d{3} \d\d \d{4}|\d{3}\.\d{3}\.\d{3}-\d\d|\d{3}-\d{3}-\d{3} \d\d|[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z] ?\d\d ?\d\d ?\d\d ?[A-D]"
                 r"|[A-Z]{6}\d\d[A-EHLMPR-T]\d\d[A-Z]\d{3}[A-Z]|[12] \d\d \d\d \d[\dAB] \d{3} \d{3} \d\d|(?:\d{8}|[XYZ]-?\d{7})-?[A-HJ-NP-TV-Z])(?![\w-]| \d)"),
    ("phone", r"(?<![\w+])(\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"),
    # as dialled within a country: with a leading zero, or ten digits in three groups
    ("phone", r"(?<![\w+.,/-])(?<!\d )(\(?0[1-9](?:[ .-]?\d\d){4}|\(?0[1-9]\d{0,3}\)?[ /-]{1,3}\d{3,8}(?:[ -]\d{2,6}){0,3}|[2-9]\d\d \d{3} \d{4})(?![\w-]|[ .]\d)"),
    ("phone", r"(?i:(?<!\w)(?:tel|phone|telephone|fax|mobile|cell|telefon|handy|mobil|téléphone|portable|teléfono|móvil|тел|телефон)\b[.:]{0,2} {0,2})(\(?\d(?:[ ()./-]{0,2}\d){5,13})(?!\d)"),
    ("account", r"(?<![\w.+-])(\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7})(?!\d)"),
    ("person", rf"(?<!\w)(?:(?:{TITLES})\.? )({_FULL}|{_NAME})"),
    ("person", rf"(?:{'|'.join(OPENINGS)})({_FULL})"),
    ("person", rf"(?<!\w)({_NAME} {_NAME} {CAPITAL}[а-яё]+(?:вич|вна|чна))(?!\w)"),  # surname, given name and patronymic
    ("person", rf"(?<!\w)(?=({_FULL}))"),  # if it starts with a given name
]]
#: Strings of which a text must hold at least one before a pattern is worth trying.
TITLE_WORDS = [f"{title}{end}" for title in TITLES.split("|") for end in (" ", ". ")]
DIGITS = [*"0123456789"]
NEEDED = [["=", ":"], KEY_STARTS, ["@"], DIGITS, [":"], DIGITS, DIGITS, DIGITS, DIGITS, DIGITS, TITLE_WORDS, OPENINGS, ["вич", "вна", "чна"], [" "]]


def luhn(digits: str) -> int:
    """The check digit that payment cards would put after these digits."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return -total % 10


class Surrogates:
    def __init__(self, key: bytes):
        self.key = key
        self.word = lru_cache(100_000)(self._word)

    def exchange(self, value: int, size: int, domain: str) -> int:
        """Another number below ``size``, by a keyed permutation without fixed points (0 only if size is 1).

        A Feistel network permutes the next even power of two; results beyond the size are permuted again. One step forward
        between its inverse and itself moves every number.
        """
        half = max(1, ((size - 1).bit_length() + 1) // 2)

        def walk(x: int, order: range) -> int:
            while True:
                left, right = x >> half, x & ((1 << half) - 1)
                for r in order:
                    noise = int.from_bytes(blake2b(f"{domain}/{size}/{r}/{right}".encode(), key=self.key).digest(), "big")
                    left, right = right, left ^ (noise & ((1 << half) - 1))
                left, right = right, left
                x = left << half | right
                if x < size:
                    return x
        return walk((walk(value, range(5, -1, -1)) + 1) % size, range(6))

    def _word(self, word: str, domain: str) -> str:
        """A word with the same kinds of letters and digits in the same places. Other characters stay."""
        places = [PLACE.get(c) for c in word]
        value, size = 0, 1
        for place in places:
            if place:
                value, size = value * len(place[0]) + place[1], size * len(place[0])
        value = self.exchange(value, size, domain + "".join("x" if p else c for p, c in zip(places, word)) + "/".join(p[0][0] for p in places if p))
        out = []
        for c, place in zip(reversed(word), reversed(places)):
            if place:
                value, k = divmod(value, len(place[0]))
                c = place[0][k]
            out.append(c)
        return "".join(reversed(out))

    def like(self, word: str, domain: str) -> str:
        """A surrogate that disregards case, then takes on the word's own."""
        new = self.word(word.lower(), domain) if len(word.lower()) == len(word) else self.word(word, domain)
        return "".join(n.upper() if c.isupper() and len(n.upper()) == 1 else n for c, n in zip(word, new))

    def name(self, word: str) -> str:
        if word.capitalize() in GIVEN_AT:
            k, at = GIVEN_AT[word.capitalize()]
            new = GIVEN[k][self.exchange(at, len(GIVEN[k]), f"given{k}")]
            return new.upper() if word.isupper() else new
        new = self.like(word, "name")
        while new.capitalize() in GIVEN_AT:  # taken by the pools, so on to the next
            new = self.like(new, "name")
        return new

    @staticmethod
    def holds(kind: str, text: str, found: re.Match) -> bool:
        """Whether a match is what its pattern looks for, as far as the pattern cannot tell."""
        value = found[1]
        if kind == "address" and ":" in value:
            try:
                return any(c.isdigit() for c in value) and bool(IPv6Address(value))
            except ValueError:
                return False
        if kind == "address":
            before = text[found.start() - 1 : found.start()]
            return not (before.isdigit() or before == ".") and all(int(x) < 256 for x in value.split("."))
        if kind == "identity" and (spanish := re.fullmatch(r"([XYZ]?)-?(\d{7,8})-?([A-Z])", value)):
            first, number, letter = spanish.groups()
            return "TRWAGMYFPDXBNJZSQVHLCKE"[int(f"{'XYZ'.index(first) if first else ''}{number}") % 23] == letter
        if kind == "phone" and value.lstrip("(")[0] == "0":
            return 8 <= sum(c.isdigit() for c in value) <= 13
        if kind == "person" and not found[0]:
            if value.rsplit(" ", 1)[-1].capitalize() in NAMED_AFTER or text[max(0, found.start() - 6) : found.start()].endswith(PLACE_STARTS):
                return False
            return re.split("[ -]", value, maxsplit=1)[0].capitalize() in GIVEN_AT
        return True

    def replace(self, kind: str, value: str) -> str:
        """The surrogate of one detected value."""
        if kind == "person":
            return re.sub(r"[^\W\d_]+", lambda m: self.name(m[0]), value)
        if kind == "email":
            user, _, host = value.partition("@")
            *labels, top = host.split(".")
            return ".".join([f"{self.like(user, 'user')}@{self.like(labels[0], 'host')}", *(self.like(x, "host") for x in labels[1:]), top])
        if kind == "address" and ":" in value:  # the first group tells the kind of network
            number = int(IPv6Address(value))
            return str(IPv6Address(number >> 112 << 112 | self.exchange(number & ((1 << 112) - 1), 1 << 112, kind)))
        if kind == "address":
            number = self.exchange(int.from_bytes(bytes(map(int, value.split("."))), "big"), 1 << 32, kind)
            return ".".join(map(str, number.to_bytes(4, "big")))
        if kind == "secret":
            if re.fullmatch(r"[\da-f]+|[\dA-F]+", value):
                new = f"{self.exchange(int(value, 16), 16 ** len(value), kind):0{len(value)}x}"
                return new.upper() if value.isupper() else new
            return self.like(value, kind)
        if kind == "key":  # these tell upper from lower case
            return "".join(n.upper() if c.isupper() else n for c, n in zip(value, self.word(value.lower(), "key" + "".join("u" if c.isupper() else "l" for c in value))))
        letters = re.sub(r"[ ./()-]", "", value)
        if kind == "account" and letters.isdigit():
            # the issuer's first digit stays, and a number whose check digit is right gets one that is
            check = (int(letters[-1]) - luhn(letters[:-1])) % 10
            new = letters[0] + self.word(letters[1:-1], "account")
            new += str((luhn(new) + check) % 10)
        elif kind == "phone":
            keep = len(re.match(r"\+?\d*?(?=[ .(-])|", value)[0]) if value[0] == "+" else 0  # the country's code
            new = letters[:keep] + self.word(letters[keep:], "phone")
        elif kind == "identity":
            new = self.like(letters, kind)
        else:
            new = letters[:2] + self.like(letters[2:], "account")
        follow = iter(new)
        return "".join(c if c in " ./()-" else next(follow) for c in value)

    def clean(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with surrogates, and how many values of each kind it had. Where two overlap, the kind listed first wins."""
        found = []
        for rank, (kind, pattern) in enumerate(PATTERNS):
            if any(part in text for part in NEEDED[rank]):
                found += [(*m.span(1), rank, kind) for m in pattern.finditer(text) if self.holds(kind, text, m)]
        if not found:
            return text, {}
        taken: list[tuple[int, int, int, str]] = []
        for one in sorted(found):
            if not taken or taken[-1][1] <= one[0]:
                taken.append(one)
            elif one[3] == taken[-1][3] == "person":  # a name of three words, or one that two patterns find
                taken[-1] = (taken[-1][0], max(one[1], taken[-1][1]), *taken[-1][2:])
            elif one[2] < taken[-1][2]:
                taken[-1] = one
        counts = Counter(kind for *_, kind in taken)
        spans = [(a, b, kind) for a, b, _, kind in taken]
        names = {w for a, b, kind in spans if kind == "person" for w in re.findall(r"[^\W\d_]{3,}", text[a:b])}
        if names:  # the same people by one name only, wherever nothing else was found
            ends = [b for _, b, _ in spans]
            for m in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names)))})(?!\w)", text):
                after = bisect_right(ends, m.start())
                if after == len(ends) or m.end() <= taken[after][0]:
                    spans.append((*m.span(), "person"))
        out, end = [], 0
        for a, b, kind in sorted(spans):
            out += [text[end:a], self.replace(kind, text[a:b])]
            end = b
        new = "".join([*out, text[end:]])
        return new, dict(counts)


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in the column ``text``, and ``replaced``: a count for each kind of value.

    All other columns and rows stay as they are, apart from one that is called ``replaced`` already, which is overwritten.
    A null text stays null, with nothing replaced.
    """
    kept = documents.drop("replaced")
    at = kept.columns.index("text")
    schema = StructType([*kept.schema.fields, StructField("replaced", MapType(StringType(), IntegerType()))])

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = Surrogates(key.encode())
        for batch in source:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts, counts = zip(*((None, {}) if text is None else maker.clean(text) for (text,) in rows(part.select([at]))), strict=True)
                columns = list(part.columns)
                columns[at] = pa.array(texts, part.schema.field(at).type)
                columns.append(pa.array([list(c.items()) for c in counts], pa.map_(pa.string(), pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "replaced"])
    return kept.mapInArrow(run, schema)


def document_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets. The key is a secret of the run in production."""
    key = spark.conf.get("kassa.surrogates.key", "not a secret")
    return with_surrogates(table(spark, root, "documents").select(F.col("doc_id"), "text"), key)
