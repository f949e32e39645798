"""Replace personal data by invented values of the same kind and form.

E-mail addresses, phone numbers, payment card numbers, IPv4 addresses and names
behind a title are found by pattern.  What takes a value's place is drawn from a
keyed digest of it, so the same person stays the same everywhere.  All values of
the corpus are drawn together and checked: no two share a surrogate, and no
surrogate is a value that really occurs; whatever clashes is drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir

# Titles, by the gender and script of the names that follow them.  "M." is one only with its full stop, and not in "p.M.".
TITLES = (
    ("male_latin", r"Mr|Mister|Sir|Lord|Herr|Herrn|Monsieur|(?<!\.)M(?=\.)|Señor|Sr|Don"),
    ("female_latin", "Mrs|Ms|Miss|Madam|Lady|Frau|Fräulein|Madame|Mme|Mademoiselle|Mlle|Señora|Señorita|Sra|Srta|Doña|Doctora|Dra|Profesora"),
    ("any_latin", "Mx|Dr|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Profesor|Rev|Reverend"),
    ("male_cyrillic", "Господин|господин"),
    ("female_cyrillic", "Госпожа|госпожа"),
)
ONE_TITLE = "(?:" + "|".join(t for _, t in TITLES) + r")(?!\p{L})\.?"
TITLE = rf"{ONE_TITLE}(?: {ONE_TITLE}){{0,5}}+"  # "Frau Prof. Dr."
# Smith, McDonald, O'Brien, Smith-Jones
NAME = r"\p{Lu}(?:\p{Ll}+|['’](?=\p{Lu}\p{Ll}))(?:['’-]?\p{Lu}\p{Ll}+)*+(?!\p{L})"
INITIALS = r"(?:\p{Lu}\.)++"
GIVEN = rf"(?:{NAME}|{INITIALS})(?: {INITIALS})*+"
SURNAME_ALONE = rf"(?:(?:von|van|zu|de|del|di|du|da)(?: (?:der|den|dem|la|las|los))? |[Dd]['’])?{NAME}"
TITLED = rf"(?<!\p{{L}}){TITLE} (?:{GIVEN} {NAME}|{SURNAME_ALONE})"
# Country codes; no code begins with another one.
COUNTRY = r"(?:\+|00(?=[34]))(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
_DIGIT = r"(?:[ ./()-]{0,2}[0-9])"
PHONES = (
    r"(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
    rf"\+1{_DIGIT}{{10}}",
    rf"(?:\+|00)3[34](?: ?\(0\))?{_DIGIT}{{9}}",  # France, Spain
    rf"(?!(?:\+1|(?:\+|00)3[34])){COUNTRY}(?: ?\(0\))?{_DIGIT}{{7,11}}",
    r"0[1-9](?<gap>[ .-]?)[0-9]{2}(?:\k<gap>[0-9]{2}){3}",  # France
    r"\(?0[1-9][0-9]{1,4}\)?(?: ?[/-] ?| )(?:[0-9][ -]?){4,8}[0-9]",  # Germany, Britain: area code, number
    r"[89][0-9]{2}(?: [0-9]{2}){3}|[89][0-9] [0-9]{3}(?: [0-9]{2}){2}",  # Spain
)
# Bare digits, and groups of three as in any large number, are a phone number only behind a word that says so.
CALL = r"(?<=(?i:tel|tél|phone|fono|fon|mobile|móvil|mobil|handy|cell|fax|call|whatsapp)\.?:?\x20?)"
BARE = r"[2-9][0-9]{9}|[67][0-9]{8}|[6-9][0-9]{2}(?: [0-9]{3}){2}"  # North America; Spain
KINDS = (
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,30}\.[A-Za-z]{2,63}"),
    ("ipv4", r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"),
    ("card", r"(?<![A-Za-z0-9])[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}(?![A-Za-z0-9])"),
    ("phone", r"(?<![A-Za-z0-9])(?<![0-9][.,])(?=[+(0-9])(?:" + "|".join(PHONES) + rf"|{CALL}(?:{BARE})" + r")(?![A-Za-z0-9]|[.,][0-9])"),
    ("name", TITLED),
)
ANY = "|".join(pattern for _, pattern in KINDS)
ATTEMPTS_PER_DIGIT = 8
# Syllables of invented names, and the endings of given names, by script.
SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe ga go ka ke la le li lo ma me mi mo na ne ni no ra re ri ro sa se".split(),
    "cyrillic": "ба бе би бо да де ди до фа фе га го ка ке ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са се".split(),
}
ENDINGS = {"male_latin": "n", "female_latin": "lia", "any_latin": "ris", "male_cyrillic": "н", "female_cyrillic": "лия"}


def kind_of(value: Column) -> Column:
    """Which kind of personal data a matched string is."""
    out = F.when(value.rlike("^[+(0-9]"), "phone").otherwise("name")
    for kind, pattern in reversed(KINDS[:-2]):
        out = F.when(value.rlike(f"^(?:{pattern})$"), kind).otherwise(out)
    return out


def is_personal(value: Column) -> Column:
    """Whether a matched string is personal data: a number in the form of a card's needs a right check digit."""
    return (kind_of(value) != "card") | F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))


def _number(digest: Column, at: int) -> Column:
    return F.conv(F.substring(digest, at, 4), 16, 10).cast("int")


def _word(digest: Column, at: int, syllables: int, script: str = "latin") -> Column:
    """An invented word, drawn from the digest's digits from place ``at``."""
    known = F.array(*map(F.lit, SYLLABLES[script]))
    return F.concat(*[F.element_at(known, _number(digest, at + 4 * i) % len(SYLLABLES[script]) + 1) for i in range(syllables)])


def _growing_word(digest: Column, syllables: int, attempt: Column, script: str) -> Column:
    """An invented word that is one syllable longer with each attempt, so that there are always enough of them."""
    known = F.array(*map(F.lit, SYLLABLES[script]))
    number = lambda i: F.conv(F.substring(digest, i * 4 + 1, F.lit(4)), 16, 10).cast("int")
    places = F.sequence(F.lit(0), F.least(attempt + syllables, F.lit(16)) - 1)
    return F.array_join(F.transform(places, lambda i: F.element_at(known, number(i) % len(SYLLABLES[script]) + 1)), "")


def _digits(value: Column, digest: Column) -> Column:
    """``value`` with every digit drawn anew; other characters stay."""
    drawn = F.translate(digest, "abcdef", "273849")
    fresh = lambda i: F.when(F.substring(value, i, F.lit(1)).rlike("[0-9]"), F.substring(drawn, i, F.lit(1))).otherwise(F.substring(value, i, F.lit(1)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.char_length(value)), lambda i: fresh(i)), "")


def _card(value: Column, digest: Column) -> Column:
    """A card number of the same network and spacing, with a right check digit."""
    number = F.concat(F.substring(value, 1, 1), _digits(F.substring(value, F.lit(2), F.char_length(value) - 2), digest))
    plain = F.regexp_replace(number, "[^0-9]", "")

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(plain, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.lit(15)), F.lit(0), add)
    return F.concat(number, F.pmod(-total, F.lit(10)).cast("string"))


def _name_parts(value: Column) -> list[Column]:
    """Title, given name (or none), surname and style of a titled name."""
    title, given, surname = (F.regexp_extract(value, rf"^({TITLE}) (?:({GIVEN}) (?={NAME}$))?(.+)$", i) for i in (1, 2, 3))
    style = F.coalesce(*[F.when(title.rlike(rf"^(?:{titles})(?!\p{{L}})"), style) for style, titles in TITLES])
    return [title.alias("title"), given.alias("given"), surname.alias("surname"), style.alias("style")]


def surrogate(value: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The replacement drawn for a value; another ``attempt`` gives another one."""
    secret = F.concat_ws("|", F.lit(key), attempt)
    digest = F.sha2(F.concat_ws("|", secret, kind, value), 256)
    local = F.concat(_word(digest, 1, 4), F.when(value.rlike("[0-9]@"), F.concat(F.lit("."), _number(digest, 40) % 90 + 10)).otherwise(""))
    # The country code, a leading zero and the digit that tells the kind of line stay.
    country = F.regexp_extract(value, rf"^(?:{COUNTRY}[ .-]?)?(?:\(0\) ?)?\(?0?[1-9]?", 0)
    # Where real numbers fill their format, later attempts add digits, so that there is always a free one.
    more = F.substring(F.translate(digest, "abcdef", "273849"), F.lit(40), F.least(F.floor(attempt / ATTEMPTS_PER_DIGIT), F.lit(20)).cast("int"))
    names = F.lit(None).cast("string")
    for style, ending in ENDINGS.items():
        script = style.split("_")[1]
        names = F.when(kind == f"given_{style}", F.concat(_growing_word(digest, 2, attempt, script), F.lit(ending))).otherwise(names)
        names = F.when(kind == f"surname_{script}", _growing_word(digest, 5, attempt, script)).otherwise(names)
    return (
        F.when(kind == "email", F.concat(local, F.lit("@"), _word(digest, 20, 3), F.lit(".example")))
        .when(kind == "ipv4", F.concat_ws(".", *[_number(digest, at) % 254 + 1 for at in (1, 5, 9, 13)]))
        .when(kind == "card", _card(value, digest))
        .when(kind == "phone", F.concat(country, _digits(F.substring(value, F.char_length(country) + 1, F.char_length(value)), digest), more))
        .otherwise(F.initcap(names))
    )


def _draw_distinct(values: DataFrame, key: str) -> DataFrame:
    """value, kind and surrogate of distinct values and kinds: surrogates are distinct and none of them is a value."""
    drawn = values.select("value", "kind", F.lit(0).alias("attempt"))
    while True:
        drawn = drawn.select("value", "kind", "attempt", surrogate(F.col("value"), F.col("kind"), key, F.col("attempt")).alias("surrogate")).checkpoint()
        order = Window.partitionBy("surrogate").orderBy("attempt", "value", "kind")
        real = drawn.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
        checked = drawn.withColumn("place", F.row_number().over(order)).join(real, "surrogate", "left")
        clash = (F.col("place") > 1) | F.col("real").isNotNull()
        if checked.filter(clash).isEmpty():
            return drawn.select("value", "kind", "surrogate")
        drawn = checked.select("value", "kind", (F.col("attempt") + clash.cast("int")).alias("attempt"))


def draw(values: DataFrame, key: str) -> DataFrame:
    """value, kind and surrogate of distinct values: surrogates are distinct and none of them is a value.

    Surnames and given names are drawn on their own, so a family shares its
    surname under all titles, and different names stay different.
    """
    known = values.select("value", kind_of(F.col("value")).alias("kind"))
    names = known.filter("kind = 'name'").select("value", *_name_parts(F.col("value")))
    names = names.withColumn("surname_kind", F.concat(F.lit("surname_"), F.substring_index("style", "_", -1))).withColumn(
        "given_kind", F.concat(F.lit("given_"), "style")
    )
    parts = F.array(F.struct(F.col("surname").alias("value"), F.col("surname_kind").alias("kind")), F.struct(F.col("given").alias("value"), F.col("given_kind").alias("kind")))
    single = names.select(F.explode(parts).alias("part")).select("part.*").filter("value != ''").distinct()
    drawn = _draw_distinct(known.filter("kind != 'name'").unionByName(single), key)
    part = lambda name: drawn.select(F.col("value").alias(name), F.col("kind").alias(f"{name}_kind"), F.col("surrogate").alias(f"new_{name}"))
    named = names.join(part("surname"), ["surname", "surname_kind"]).join(part("given"), ["given", "given_kind"], "left")
    whole = named.select("value", F.lit("name").alias("kind"), F.concat_ws(" ", "title", "new_given", "new_surname").alias("surrogate"))
    return drawn.filter(~F.col("kind").rlike("^(?:surname|given)_")).unionByName(whole)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and n_replaced, how many stand in it.

    One row per input row.  A text without personal data is unchanged, null
    included; repeated rows get the same surrogates; other columns, a null
    doc_id among them, are passed on (one named n_replaced is overwritten).
    Without ``key`` nobody can tell which value a surrogate stands for.
    """
    checkpoint_dir(docs.sparkSession)
    names = [c for c in docs.columns if c != "n_replaced"]
    held = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    plain = docs.filter(~held).select(*[F.col(f"`{c}`") for c in names], F.lit(0).alias("n_replaced"))
    value = lambda v: F.when(v.contains("@"), F.lower(v)).otherwise(v)
    found = (
        docs.filter(held)
        .select(
            F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"),
            F.transform(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), value).alias("values"),
            F.monotonically_increasing_id().alias("row"),
        )
        .checkpoint()
    )
    mentions = found.select("row", F.posexplode("values").alias("place", "value"))
    drawn = draw(mentions.select("value").distinct().filter(is_personal(F.col("value"))), key)
    fresh = (  # what is not personal stands for itself
        mentions.join(drawn.select("value", "surrogate"), "value", "left")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", F.coalesce("surrogate", "value").alias("surrogate")))).alias("fresh"),
            F.count("surrogate").cast("int").alias("n_replaced"),
        )
    )
    between = F.split("doc.text", ANY, -1)
    text = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get("fresh.surrogate", i), F.lit("")))), "")
    replaced = found.join(fresh, "row").withColumn("new_text", text)
    columns = [F.col("new_text").alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in names]
    return plain.unionByName(replaced.select(*columns, "n_replaced"))
