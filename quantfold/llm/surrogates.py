"""Personal data replaced by keyed surrogates of the same type and format, in DataFrame operations only."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.session import checkpoint_root, frees_shuffles

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# A name, without the ending 's.
NAME = r"\p{Lu}(?:\p{L}|['-](?!s(?!\p{L}))\p{L})+"
# What counts as personal data or a secret, as alternatives of one pattern.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "secret": r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,64}(?![\p{L}\p{N}])",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "card": r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,5}|\(\d{3}\) ?\d{3}-\d{4})(?!\d)",
    # without a country code: 3-3-4 digits, or at least 9 digits from a leading zero, but no dates
    "national phone": r"(?<!\d)(?<!\d[.,/:-])(?:(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
                      r"|(?!\d\d[./-]\d\d[./-]\d{4})(?=0(?:[ ./-]?\d){8})0\d{1,4}(?:[ ./-]?\d{2,8}){1,5}"
                      r"|\(0\d{1,4}\) ?\d{2,8}(?:[ .-]?\d{2,4}){0,3})(?![.,/:-]?\d)",
    "person": r"(?<!\p{L})(?:Mr\.|Mrs\.|Ms\.|Miss|Herr|Frau|Monsieur|Madame|Señora?|г-н|г-жа|Г-н|Г-жа) "
              rf"{NAME}(?: {NAME})?",
}
PATTERN = "|".join(PATTERNS.values())
# Endings that Russian surnames take after ов, ев and ин.
ENDINGS = "а|у|ым|ой|е"
FEMALE = r"^(?:Mrs|Ms|Miss|Frau|Madame|Señora|г-жа|Г-жа)"

# Given names by gender and script, and syllables that surnames are built from.
GIVEN = {
    "f-latin": "Anna Clara Diana Elena Julia Laura Maria Nora Paula Sara Silvia Vera",
    "m-latin": "Adam Bruno David Emil Felix Hugo Jonas Leo Martin Oscar Paul Victor",
    "f-cyrillic": "Анна Вера Дарья Елена Ирина Мария Нина Ольга Полина Софья Тамара Юлия",
    "m-cyrillic": "Антон Борис Виктор Денис Егор Иван Кирилл Максим Олег Павел Роман Юрий",
}
SYLLABLES = {"latin": "ba den kor lin mar nel por ran sel tor vel wen zan fel gar hol",
             "cyrillic": "бар вел гор дан зар кол лан мар нов пол рад сел тур фед хол чер"}


def _word(words: str, at: str) -> str:
    """SQL for the word of a list that two hex digits of the hash ``h`` choose."""
    items = words.split()
    listed = ", ".join(f"'{w}'" for w in items)
    return f"element_at(array({listed}), 1 + cast(conv(substr(h, {at}, 4), 16, 10) as int) % {len(items)})"


def _surrogate() -> str:
    """SQL for the surrogate of the entity (kind, canon) from its hash ``h`` and ``attempt``."""
    given = " ".join(f"when 'given-{k}' then concat({_word(v, '1')}, array_join(transform("
                     f"sequence(0, attempt), i -> if(i = 0, '', concat('-', {_word(v, '4 * i + 1')}))), ''))" for k, v in GIVEN.items())
    surname = " ".join(f"when 'surname-{k}' then initcap(array_join(transform(sequence(0, attempt + 2), i -> {_word(v, '4 * i + 1')}), ''))"
                       for k, v in SYLLABLES.items())
    return f"""case kind
        when 'ip' then array_join(transform(array(1, 3, 5, 7), i -> cast(conv(substr(h, i, 2), 16, 10) as int) % 223 + 1), '.')
        when 'secret' then substr(h, 1, length(canon))
        when 'email' then concat(substr(translate(h, '0123456789', 'ghijklmnop'), 1, attempt), array_join(transform(split(substring_index(canon, '.', size(split(canon, '[.]')) - 1), ''),
            (c, i) -> case when c rlike '[0-9]' then string(cast(conv(substr(h, i % 126 + 1, 2), 16, 10) as int) % 10)
                           when c rlike '\\\\p{{L}}' then char(97 + cast(conv(substr(h, i % 126 + 1, 2), 16, 10) as int) % 26)
                           else c end), ''), '.', substring_index(canon, '.', -1))
        {given} {surname}
        end"""


# The surrogate of the number canon: all digits after the first, as halves l and r, run through a keyed permutation of their
# values, one step on, and back.  So no two numbers share a surrogate and none keeps its own, however few values there are.
PERMUTED = """concat(left(canon, 1), aggregate(array(1, 2, 3, 4, 5, 6, 0, -6, -5, -4, -3, -2, -1),
    named_struct('l', bigint(substr(canon, 2, int((length(canon) - 1) / 2))), 'r', bigint(substr(canon, 2 + int((length(canon) - 1) / 2)))),
    (a, i) -> named_struct(
        'l', if(i % 2 = 0, pmod(a.l + if(i = 0, 1, int(sign(i)) * {by_r}), {size_l}), a.l),
        'r', if(i % 2 = 0, a.r, pmod(a.r + int(sign(i)) * {by_l}, {size_r}))),
    a -> concat(lpad(a.l, int((length(canon) - 1) / 2), '0'), lpad(a.r, int(length(canon) / 2), '0'))))""".format(
    **{f"by_{half}": f"bigint(conv(substr(sha2(concat_ws('|', secret, abs(i), length(canon), left(canon, 1), a.{half}), 256), 1, 14), 16, 10))"
       for half in "lr"},
    size_l="bigint(rpad('1', 1 + int((length(canon) - 1) / 2), '0'))", size_r="bigint(rpad('1', 1 + int(length(canon) / 2), '0'))")
NUMBERS = "kind in ('phone', 'card')"


# Entities of the mention m, each as kind:canonical form, so that all spellings of one share it.
ENTITIES = rf"""case
    when contains(m, '@') then array(concat('email:', lower(m)))
    when m rlike '^[0-9A-Fa-f]{{32,}}$' then array(concat('secret:', lower(m)))
    when m rlike '^[0-9]+([.][0-9]+){{3}}$' then array(concat('ip:', m))
    when m rlike '^[+(]' or m rlike '^[0-9]' and length(regexp_replace(m, '[^0-9]', '')) < 13 then array(concat('phone:', regexp_replace(m, '[^0-9]', '')))
    when m rlike '^[0-9]' then array(concat('card:', regexp_replace(m, '[^0-9]', '')))
    else transform(slice(split(m, ' '), 2, 2), (w, i) -> concat(
        if(i = size(split(m, ' ')) - 2, 'surname-', if(m rlike '{FEMALE}', 'given-f-', 'given-m-')),
        if(w rlike '\\p{{IsCyrillic}}', 'cyrillic:', 'latin:'),
        lower(if(i = size(split(m, ' ')) - 2 and w rlike '\\p{{IsCyrillic}}', regexp_replace(w, '(ов|ев|ин)а$', '$1'), w)))) end"""

# A name m that stands alone, by the person of that name in the same text; Russian surnames keep their ending.
BARE_STEM = f"regexp_replace(lower(m), '(ов|ев|ин)({ENDINGS})$', '$1')"
BARE = f"""coalesce(s[concat('surname-latin:', lower(m))],
        concat(s[concat('surname-cyrillic:', {BARE_STEM})], 'ов', substr(m, length({BARE_STEM}) + 1)),
        {", ".join(f"s[concat('given-{k}:', lower(m))]" for k in GIVEN)}, m)"""

# What joins PATTERN in a text with the surrogates s: names found in it also count without a form of address.
BARE_NAMES = rf"""concat('|(?<!\\p{{L}})(?=\\p{{Lu}})(?iu:(?:', nullif(array_join(transform(
    filter(map_keys(s), k -> k like 'surname-%' or k like 'given-%'),
    k -> concat(substring_index(k, ':', -1), if(k rlike '^surname-cyrillic.*(ов|ев|ин)$', '(?:{ENDINGS})?', ''))), '|'), ''), '))(?!\\p{{L}})')"""

# The mention m rewritten with the surrogates in the map s: digits go into its own punctuation, capitals stay.
REWRITTEN = f"""case
    when m rlike '^[0-9A-Fa-f]{{32,}}$|@' then if(m = upper(m), upper(s[({ENTITIES})[0]]), s[({ENTITIES})[0]])
    when m rlike '^[0-9]+([.][0-9]+){{3}}$' then s[({ENTITIES})[0]]
    when m rlike '^[0-9+(]' then aggregate(split(m, ''), named_struct('t', '', 'n', 1),
        (a, c) -> if(c rlike '[0-9]', named_struct('t', concat(a.t, substr(s[({ENTITIES})[0]], a.n, 1)), 'n', a.n + 1),
                     named_struct('t', concat(a.t, c), 'n', a.n)), a -> a.t)
    when not contains(m, ' ') then {BARE}
    else concat_ws(' ', split(m, ' ')[0], array_join(transform({ENTITIES}, e -> concat(s[e],
        if(e like 'surname-cyrillic%', if(m rlike '{FEMALE}', 'ова', 'ов'), ''))), ' ')) end"""


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct entity, no two alike.

    Surrogates depend on the key, so equal entities agree between runs with one key.
    Phone and card numbers are permuted among all numbers of their length, so that one can get
    the digits of another real number, which gets others itself.  The rest comes from a keyed hash and never
    equals a real one; what collides is drawn again, all but the first of equals, until
    none is left.  Names and addresses grow with each draw, so this always ends.
    """
    checkpoint_root(entities.sparkSession)
    parts = ["substring_index(entity, ':', 1) as kind", "substr(entity, instr(entity, ':') + 1) as canon"]
    every = entities.select("entity").distinct().selectExpr("entity", *parts).checkpoint()
    numbers = every.where(NUMBERS).withColumn("secret", F.lit(key)).selectExpr("entity", f"{PERMUTED} as surrogate")
    real = every.where(f"not {NUMBERS}").select("entity")
    drawn = real.withColumn("attempt", F.lit(0))
    while True:
        hashed = drawn.selectExpr("entity", "attempt", *parts).withColumn(
            "h", F.sha2(F.concat_ws("|", F.lit(key), "entity", "attempt"), 512))
        drawn = hashed.selectExpr("entity", "attempt", "kind", f"{_surrogate()} as surrogate")
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("first"))
        taken = real.select(F.col("entity").alias("other"))
        drawn = (drawn.join(first, ["kind", "surrogate"])
                 .join(taken, F.concat_ws(":", "kind", F.lower("surrogate")) == F.col("other"), "left")
                 .selectExpr("entity", "attempt", "surrogate", "entity <> first or other is not null as collides").checkpoint())
        if not drawn.where("collides").head(1):
            return drawn.select("entity", "surrogate").union(numbers)
        drawn = drawn.selectExpr("entity", "attempt + int(collides) as attempt")


@frees_shuffles
def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of mentions in ``n_replaced``.

    E-mail and network addresses, phone and card numbers, hexadecimal secrets
    and names after a form of address are found, and these names also where they
    stand alone in the same text.  One entity has one surrogate in
    all documents however it is written, and different entities have different ones.
    Names keep gender and script; numbers keep length and punctuation.
    Whoever knows ``key`` can compute the surrogates again, so it must be secret; an empty one is refused.
    Texts without personal data, empty and null ones stay as they are.
    All columns are passed on, whatever their names; a column n_replaced is replaced.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    checkpoint_root(docs.sparkSession)
    columns = [c for c in docs.columns if c != "n_replaced"]
    # the columns travel in one struct, so that none of them clashes with those used here
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("text"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"))
    found = (rows.select("row", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))).alias("m"))
             .select("row", F.explode(F.expr(ENTITIES)).alias("entity")).distinct().checkpoint())
    maps = found.join(surrogate_table(found, key), "entity").groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("s"))
    # texts fall into the parts between mentions and the mentions themselves
    joined = rows.join(maps, "row", "left").withColumn("pattern", F.concat(F.lit(PATTERN), F.coalesce(F.expr(BARE_NAMES), F.lit(""))))
    joined = joined.withColumn("mentions", F.when(F.col("s").isNotNull(), F.regexp_extract_all("text", F.col("pattern"), F.lit(0))))
    text = F.when(F.col("s").isNull(), F.col("text")).otherwise(F.array_join(F.zip_with(
        F.split("text", F.col("pattern"), -1), F.expr(f"transform(mentions, m -> {REWRITTEN})"),
        lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""))
    return joined.select(*[text.alias("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in columns],
                         F.coalesce(F.size("mentions"), F.lit(0)).alias("n_replaced"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are drawn with: the session's setting, or a new one for this job alone."""
    return spark.conf.get("spark.quantfold.surrogateKey", "") or secrets.token_hex(32)


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_surrogates(docs, surrogate_key(spark))
