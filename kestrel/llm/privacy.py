"""Personal data in texts, replaced by surrogates of the same kind and look.

E-mail addresses, phone numbers, IP addresses, payment card and identity numbers, and
names of people are found by their form. Each gets a surrogate that depends on the value
and a secret key alone, so one person stays one person across the whole corpus without
any table of replacements. Where a text names somebody in full, single mentions of the given
or family name get the same surrogates. A surrogate keeps what its kind needs: a card number its
issuer digit and whether its check digit is right, an address its network class, a name
its script and gender.

Surrogates come from keyed permutations of all values of one form. That makes collisions
impossible: different values always get different surrogates, and none gets itself. Values
that would land outside their class go round again until they are inside.
"""

from __future__ import annotations

import hmac
import re
import unicodedata
from bisect import bisect
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from kestrel.llm.rows import map_batches

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERN = re.compile(
    rf"(?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    rf"|(?P<ip>(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d))"
    rf"|(?P<phone>(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:[ .-]?\d{{2,4}}){{2,4}}(?!\w)"
    rf"|(?<![\w+])(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[.-]\d{{4}}(?!\w))"
    rf"|(?P<identity>(?<![\w-])\d{{3}}-\d{{2}}-\d{{4}}(?![\w-]))"
    rf"|(?P<card>(?<![\w-])\d(?:[ -]?\d){{12,18}}(?![\w-]))", re.ASCII)
TITLES = {"Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra"}
# Upper-case letters of every script; none lies beyond this range. Sets without the rare ones above U+FFFF are searched faster.
_CAPITALS = "".join(c for c in map(chr, range(0x20000)) if c.isupper())
_UPPER = "(?:[{}]|(?=[\U00010000-\U0001ffff])[{}])".format(*("".join(c for c in _CAPITALS if (c > "\uffff") == rare) for rare in (False, True)))
_LETTER = r"(?:[^\W\d_]|[\u0300-\u036f])"
WORD = rf"{_UPPER}(?:{_LETTER}+|['’]{_UPPER}{_LETTER}+)(?:['’-]{_UPPER}{_LETTER}+)*(?!\w)"
# A given name or title, initials and particles, then a family name.
NAME = re.compile(rf"\b(?={_UPPER})(?:(?P<title>{'|'.join(sorted(TITLES))})\b\.? (?:(?P<titled>{WORD})(?P<inner>(?: {_UPPER}\b\.?)*"
                  rf"(?: (?:van|von|de|da|di|del|della|der|den|dos|la|le|bin|ibn|al|zu))* ))?(?P<only>{WORD})"
                  rf"|(?P<first>{WORD})(?P<middle>(?: {_UPPER}\b\.?)*"
                  rf"(?: (?:van|von|de|da|di|del|della|der|den|dos|la|le|bin|ibn|al|zu))* )(?P<last>{WORD}))")
# What shows that two capitalised words name a person: words before them, or after.
BEFORE = re.compile(r"(?:\b(?:[Dd]ear|[Hh]ello|[Hh]i|named|called|name is|I am|I'm|[Aa]uthor|[Cc]ontact|[Ss]igned|[Rr]egards|[Ss]incerely"
                    r"|[Ww]ritten by|[Pp]atient|[Cc]ustomer|[Ee]mployee|[Nn]ame)[,:]?\s+)$")
AFTER = re.compile(r"(?:'s (?:wife|husband|mother|father|son|daughter)|,? (?:who|said|says|wrote|writes|called|asked|told|met|lives|lived"
                   r"|was born|replied|sagte|schrieb|dijo|escribió|сказала?|написала?)\b|,? [(<]?[\w.+-]+@|,? \(?\+?\d[\d ().-]{6})")
# Capitalised words that begin no person's name, and those that end none.
OTHER = set("A An The This That These Those In On At By For From With And Or But If When Where Then New North South East West United "
            "Great White Black Supreme Prime Los Las San Saint Our Your My His Her Their Its We You They He She It Not No Yes Please "
            "House Court University College Institute Company Inc Ltd Corp Bank Ministry Department Office Street Road Avenue City "
            "State States Kingdom Nations Union Council Committee Team Group Service Support Center Centre Of To Is Was Are Be "
            "January February March April May June July August September October November December Monday Tuesday Wednesday "
            "Thursday Friday Saturday Sunday Der Die Das Ein Eine Le La Les El Un Una Une".split())

# Common given names by script and gender; a name is replaced by another of its list.
GIVEN_NAMES = {
    "latin, female":
        "Aaliyah Abigail Adriana Agnes Agnieszka Aisha Alejandra Alexandra Alice Alicia Alison Amanda Amelia Amina Amy Ana "
        "Andrea Angela Angelica Anita Anja Anjali Anke Anna Anne Annette Antonia Ashley Astrid Aurora Ayesha Barbara Beatrice "
        "Beatriz Berta Beth Birgit Brenda Bridget Brigitte Camila Camille Carla Carmen Carol Carolina Caroline Catherine "
        "Cecilia Celine Charlotte Chiara Chloe Christina Christine Claire Clara Claudia Cristina Cynthia Daniela Deborah Debra "
        "Denise Diana Diane Divya Donna Doris Dorothy Eleanor Elena Elisa Elise Elizabeth Ella Ellen Elsa Emily Emma Esther Eva "
        "Eve Evelyn Fatima Fernanda Fiona Francesca Francoise Franziska Françoise Frida Gabriela Gabrielle Gisela Giulia Gloria "
        "Greta Gudrun Hanna Hannah Heather Heidi Helen Helena Helga Hélène Ines Ingrid Inés Irene Isabel Isabella Isabelle "
        "Jacqueline Jana Jane Janet Janice Jasmine Jean Jeanne Jennifer Jessica Joan Joanna Johanna Josephine Joyce Juana "
        "Judith Julia Julie Juliette Karen Karin Karina Katarina Kate Katharina Katherine Kathleen Katja Kavita Kelly Kim "
        "Kimberly Kirsten Lakshmi Lara Latoya Laura Lea Leah Leila Lena Leonie Leticia Lily Linda Lisa Lucia Lucy Lucía Luisa "
        "Lydia Madeleine Magdalena Manon Marcela Margaret Margarita Maria Marian Marianne Marie Marina Marion Marta Martha Mary "
        "María Mathilde Megan Mei Melanie Melissa Mercedes Mia Michelle Monika Mónica Nadia Nancy Natalia Natalie Nathalie Neha "
        "Nicole Nina Nora Olga Olivia Pamela Patricia Paula Pauline Petra Pilar Pooja Priya Rachel Raquel Rebecca Regina Renate "
        "Rita Roberta Rocío Rosa Ruth Sabine Sabrina Samantha Sandra Sara Sarah Sharon Shirley Silvia Simone Sofia Sofía Sonia "
        "Sophie Stefanie Stephanie Sunita Susan Susanne Sylvia Tanja Tara Teresa Theresa Ulrike Ursula Valentina Valerie "
        "Vanessa Vera Veronica Victoria Yasmin Yolanda Yuki Yvonne Zoe",
    "latin, male":
        "Aaron Abdul Abdullah Abraham Adam Adrian Ahmed Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre "
        "Alfred Ali Amir Amit Anders Andreas Andrew André Andrés Angelo Anthony Antoine Anton Antonio Arjun Arnold Arthur "
        "Arturo Axel Benjamin Bernard Bernd Björn Bob Brandon Brian Bruce Bruno Carl Carlos Charles Chen Christian Christoph "
        "Christopher Claude Craig Daniel David Dennis Diego Dieter Dirk Dominik Donald Douglas Dylan Eduardo Edward Emil Emilio "
        "Emmanuel Enrique Eric Erik Ernst Ethan Eugene Fabian Felipe Felix Ferdinand Fernando Florian Francisco Frank Franz "
        "François Fred Frederick Friedrich Gabriel Gary George Gerald Gerhard Gilbert Giovanni Giuseppe Gonzalo Gregory "
        "Guillaume Guillermo Gunnar Gustav Günter Hamid Hans Harald Harold Harry Hassan Heinrich Helmut Henry Hiroshi Hugo "
        "Hussein Ian Ibrahim Ignacio Igor Ivan Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jeffrey Jens Jeremy Jerry "
        "Jesús Joachim Joaquín Joe Johan Johann Johannes John Jonas Jonathan Jorge Joseph Joshua José Juan Julian Julien Justin "
        "Jürgen Karl Keith Kenji Kenneth Kevin Khaled Klaus Kumar Kurt Kyle Lars Laurent Lawrence Leo Leon Leonard Leonardo "
        "Liam Lorenzo Louis Luca Lucas Ludwig Luigi Luis Lukas Magnus Manfred Manuel Marc Marcel Marco Marcus Mario Mark Markus "
        "Martin Mateo Matteo Matthew Matthias Maurice Max Maximilian Michael Miguel Mike Mohamed Mohammed Muhammad Nathan "
        "Nicholas Nicolas Niklas Noah Olaf Oliver Olivier Omar Oscar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philippe "
        "Pierre Piotr Rafael Rahul Raj Rajesh Ralph Ramón Raymond Raúl Reinhard René Ricardo Richard Robert Roberto Rodrigo "
        "Roger Roland Rolf Roman Ronald Ruben Rudolf Russell Ryan Salvador Samuel Sanjay Santiago Scott Sean Sebastian Sergio "
        "Simon Stefan Stephen Steve Steven Suresh Sven Terry Theodore Thierry Thomas Timothy Tobias Tom Tomasz Tyler Uwe "
        "Vicente Victor Vijay Vincent Walter Werner Wilhelm William Wolfgang Xavier Yusuf Yves Zachary",
    "cyrillic, female":
        "Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Евгения Екатерина Елена Елизавета "
        "Зинаида Ирина Ксения Лариса Любовь Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга Полина Раиса "
        "Светлана София Тамара Татьяна Юлия",
    "cyrillic, male":
        "Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Вячеслав Геннадий "
        "Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита "
        "Николай Олег Павел Пётр Роман Сергей Станислав Степан Фёдор Юрий Ярослав",
    "greek, female":
        "Άννα Αγγελική Αθηνά Αικατερίνη Αναστασία Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κατερίνα "
        "Κωνσταντίνα Μαρία Παναγιώτα Σοφία Χριστίνα",
    "greek, male":
        "Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Θανάσης Ιωάννης Κωνσταντίνος Κώστας "
        "Μιχάλης Νίκος Νικόλαος Πέτρος Παναγιώτης Σπύρος Στέλιος Χρήστος",
}
# Letters change within their group, so words stay pronounceable and in their script.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáãåæ", "éèêë", "íìîï", "óòôöõø", "úùûü", "çñ", "аеиоуыэюя",
             "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ"]
# Domains that name no person: mail providers, and those reserved for examples.
PUBLIC_DOMAINS = re.compile(r"(?:^|\.)(?:example\.(?:com|org|net)|gmail\.com|outlook\.com|hotmail\.com|yahoo\.com|gmx\.de)$")


# Names that are ordinary words as well. At the start of a sentence, these alone name nobody.
ORDINARY = set("Amber April Archer Art Ash Autumn Baker Banks Bell Bill Bishop Black Bond Brook Brooks Brown Bush Butler Carpenter Carter "
               "Case Chance Chase Christian Church Clay Cliff Cook Cross Dawn Day Dean Drew Earl Faith Farmer Field Fisher Ford Forest Fox "
               "Frank Gene Glass Grace Grant Gray Green Hall Hardy Harmony Heath Hill Hope Hunt Hunter Iris Ivy Jack Jewel Joy June Justice "
               "King Knight Lane Lily Little Long Love Major March Mark Marks Marsh Mason Max May Melody Mercy Miles Mills Moore Nick Olive "
               "Page Park Parks Pat Patience Pearl Penny Piper Pope Porter Potter Price Ray Reed Rice Rich Rob Robin Rose Ruby Rush Sage "
               "Sandy Shepherd Short Singer Skip Smart Sterling Stone Sue Summer Sunny Swift Taylor Tanner Turner Violet Walker Wall Ward "
               "Waters Weaver West White Will Wills Winter Wise Wood Woods Young".split())
SENTENCE_START = re.compile(r"(?:^|[.!?:;]['\")\]]*\s+|\n\s*)$")


@cache
def _alphabet(letter: str) -> str | None:
    """The lower-case letters that may stand for this one: its group above, else those of its
    kind among the 32 characters around it."""
    for own in ALPHABETS:
        if letter in own:
            return own
    first, kind = ord(letter) & ~31, unicodedata.category(letter)
    own = "".join(c for c in map(chr, range(first, first + 32))
                  if c.isalpha() and unicodedata.category(c) == kind and c.lower() == c == c.upper().lower()
                  and len(c.upper()) == 1 and not any(c in a for a in ALPHABETS))
    return own if letter in own else None


class Surrogates:
    """Surrogates under one key."""

    def __init__(self, key: str):
        self.key = key.encode()
        self.given = {}
        for kind, names in GIVEN_NAMES.items():  # each name gives way to the next in a keyed order
            order = sorted(names.split(), key=lambda n: self._hash(kind, n))
            self.given |= dict(zip(order, order[1:] + order[:1]))

    def _hash(self, *parts: object) -> int:
        return int.from_bytes(hmac.digest(self.key, repr(parts).encode(), "sha512"), "big")

    def _rounds(self, value: int, size: int, form: str, back: bool) -> int:
        """Keyed permutation of range(size): a Feistel network over a square that holds it."""
        half = 1
        while half * half < size:
            half *= 2
        while True:
            left, right = divmod(value, half)
            for k in range(7, -1, -1) if back else range(8):
                if back:
                    left, right = (right - self._hash(form, size, k, left)) % half, left
                else:
                    left, right = right, (left + self._hash(form, size, k, right)) % half
            value = left * half + right
            if value < size:
                return value

    def next(self, value: int, size: int, form: str) -> int:
        """The successor of value on a keyed circle through range(size)."""
        place = self._rounds(value, size, form, True)
        return self._rounds((place + 1) % size, size, form, False)

    def text(self, value: str, form: str, fits: Callable[[str], bool] = lambda _: True) -> str:
        """Exchange letters and digits within their alphabets, case kept; others stay."""
        groups = [_alphabet(c.lower()) if len(c.lower()) == 1 else None for c in value]
        size = 1
        for g in groups:
            size *= len(g or "x")
        form = form + "".join(g[0] if g else c for g, c in zip(groups, map(str.lower, value)))
        out = value
        while size > 1:
            number = 0
            for c, g in zip(map(str.lower, out), groups):
                if g:
                    number = number * len(g) + g.index(c)
            number, new = self.next(number, size, form), []
            for c, g in zip(reversed(value), reversed(groups)):
                if g:
                    number, k = divmod(number, len(g))
                    c = g[k].upper() if c.isupper() else g[k]
                new.append(c)
            out = "".join(reversed(new))
            if fits(out):
                break
        return out

    def email(self, value: str) -> str:
        name, _, domain = value.rpartition("@")
        if PUBLIC_DOMAINS.search(domain.lower()):
            return self.text(name, f"email@{domain.lower()}") + "@" + domain
        host, _, top = domain.rpartition(".")
        return self.text(f"{name}@{host}", f"email.{top.lower()}") + "." + top

    def ip(self, value: str) -> str:
        def network(parts: tuple[int, ...]) -> str:
            a, b = parts[:2]
            return ("private-10" if a == 10 else "private-172" if a == 172 and 16 <= b < 32 else "private-192"
                    if (a, b) == (192, 168) else "local" if a == 127 else "reserved" if a == 0 or a > 223 else "public")
        parts = tuple(map(int, value.split(".")))
        own, number = network(parts), int.from_bytes(bytes(parts), "big")
        fixed = {"private-10": 24, "private-172": 20, "private-192": 16, "local": 24, "reserved": 32, "public": 32}[own]
        base = number >> fixed << fixed
        while True:
            number = base + self.next(number - base, 1 << fixed, f"ip-{own}")
            parts = tuple(number.to_bytes(4, "big"))
            if network(parts) == own:
                return ".".join(map(str, parts))

    def phone(self, value: str) -> str:
        """Keeps the country code and, in North American numbers, the fictional exchange 555."""
        code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", value)
        head, rest = (code[0], value[code.end():]) if code else ("", value)
        at = re.search(r"(?<!\d)555(?=[ .-]?\d{4}$)", rest)
        if not at:
            return head + self.text(rest, f"phone{head}")
        changed = self.text(rest[:at.start()] + rest[at.end():], f"phone{head}-555")
        return head + changed[:at.start()] + "555" + changed[at.start():]

    def identity(self, value: str) -> str:
        return self.text(value, "identity")

    def card(self, value: str) -> str:
        digits = re.sub(r"\D", "", value)

        def check(body: str) -> int:
            return sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(body)))
        body = digits[0] + self.text(digits[1:-1], f"card{digits[0]}-{len(digits)}")
        last = (int(digits[-1]) + check(digits[:-1]) - check(body)) % 10
        new = iter(f"{body}{last}")
        return re.sub(r"\d", lambda _: next(new), value)

    def given_name(self, value: str) -> str:
        """Another name of the same list, or else of the same letters' kinds."""
        plain = _listed(value)
        if plain in self.given:
            return self.given[plain].upper() if value.isupper() else self.given[plain]
        return self.text(value, "given", lambda x: _listed(x) not in self.given)

    def family_name(self, value: str) -> str:
        return self.text(unicodedata.normalize("NFC", value), "name")

    def initials(self, value: str) -> str:
        """What stands between given and family name: initials change, particles stay."""
        return re.sub(rf"{_UPPER}(?!\w)", lambda m: self.text(m[0], "initial"), value)


def _listed(name: str) -> str:
    """A name as lists spell it."""
    name = unicodedata.normalize("NFC", name)
    return name.capitalize() if name.isupper() else name


@cache
def _finder(key: str) -> Callable[[str], tuple[str, list[dict]]]:
    own = Surrogates(key)
    replaced = lru_cache(100_000)(lambda kind, value: getattr(own, kind)(value))

    def person(text: str, m: re.Match) -> list[tuple[str, str]] | None:
        """The parts of a name, each with its kind, or None if this names no person."""
        if m["title"]:
            if m["only"] in OTHER:
                return None
            if m["titled"]:
                return [("given_name", m["titled"]), ("initials", m["inner"]), ("family_name", m["only"])]
            return [("family_name", m["only"])]
        first, last = m["first"], m["last"]
        if first in OTHER or last in OTHER:
            return None
        if _listed(first) not in own.given and not (
                BEFORE.search(text, max(0, m.start() - 20), m.start()) or AFTER.match(text, m.end())):
            return None
        return [("given_name", first), ("initials", m["middle"]), ("family_name", last)]

    def find(text: str) -> tuple[str, list[dict]]:
        found = [(m.start(), m.end(), m.lastgroup, replaced(m.lastgroup, m[0])) for m in PATTERN.finditer(text)]
        taken = [x[:2] for x in found]
        at, known = 0, {}
        while m := NAME.search(text, at):
            parts = person(text, m)
            if parts is None or any(a < m.end() and m.start() < b for a, b in taken):
                at = m.start("only" if m["title"] else "last")  # the last word may begin a name
            else:
                start = m.start("titled" if m["titled"] else "only" if m["title"] else "first")
                found.append((m.start(), m.end(), "name", text[m.start():start] + "".join(replaced(*x) for x in parts)))
                at = m.end()
                for kind, name in parts:
                    if kind != "initials":
                        known |= {x: kind for x in (name, name.upper(), _listed(name)) if x not in known}
        if known:  # single mentions of the same people
            found.sort()
            starts, single = [x[0] for x in found], []
            for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(known, key=len, reverse=True)))})\b", text):
                if (_listed(m[0]) in ORDINARY and SENTENCE_START.search(text, max(0, m.start() - 20), m.start())
                        and not AFTER.match(text, m.end())):
                    continue
                k = bisect(starts, m.start())
                if (k == 0 or found[k - 1][1] <= m.start()) and (k == len(starts) or m.end() <= starts[k]):
                    single.append((m.start(), m.end(), "name", replaced(known[m[0]], m[0])))
            found += single
        out, at = [], 0
        for start, end, _, new in sorted(found):
            out += text[at:start], new
            at = end
        return "".join(out) + text[at:], [dict(zip(("start", "stop", "kind", "surrogate"), x)) for x in sorted(found)]
    return find


ENTITIES = ArrayType(StructType([StructField("start", IntegerType()), StructField("stop", IntegerType()),
                                 StructField("kind", StringType()), StructField("surrogate", StringType())]))


def replace_personal(docs: DataFrame, key: str, text_col: str = "text", entities_col: str | None = None) -> DataFrame:
    """The rows of docs with personal data in their texts replaced under ``key`` (keep it
    secret, and the same for texts that should agree). With ``entities_col``, that column
    lists what was found: start and stop in the old text, kind, and surrogate. Null texts
    stay null. Other columns are unchanged."""
    at = docs.columns.index(text_col)
    rest = [k for k, c in enumerate(docs.columns) if c != entities_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        find = _finder(key)
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                found = [(None, []) if t is None else find(t) for t in part.column(at).to_pylist()]
                out = [pa.array([x[0] for x in found], pa.string()) if c == at else part.column(c) for c in rest]
                if entities_col:
                    out.append(pa.array([x[1] for x in found], pa.list_(pa.struct(
                        [("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string()), ("surrogate", pa.string())]))))
                yield out
    return map_batches(docs, run, [*(docs.schema.fields[k] for k in rest),
                                   *([StructField(entities_col, ENTITIES)] if entities_col else [])])
