"""URL filter: host and path rules first, a weighted vocabulary for the rest."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Allow or block a host, all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


# One strict term is enough to reject a URL.  URLs are mostly written without accents.
STRICT_TERMS = tuple(dict.fromkeys("""
    porn porno porns pornos pornographic pornstar pornstars pornhub porntube xxx hentai milf milfs gangbang bukkake
    blowjob blowjobs handjob handjobs cumshot cumshots creampie deepthroat threesome upskirt camgirl camgirls camsex
    sexcam sexcams sexchat sexshop sextoys sextape sextube livesex cybersex phonesex bdsm fetish femdom escort-service
    escorts callgirl callgirls striptease stripper strippers stripclub shemale shemales nudes nsfw x-rated onlyfans-leaks
    hookups sugardaddy swingers masturbation orgasm orgasms orgy dildo dildos bestiality incest upornia redtube youporn
    xvideos xhamster xnxx brazzers
    kamagra cheap-meds online-pharmacy no-prescription without-prescription penis-enlargement male-enhancement
    online-casino online-casinos casino-online casino-bonus online-slots slots-online slot-machines free-spins sportsbook sportsbooks sports-betting bet365 1xbet online-betting online-gambling pokies
    videopoker bookmaker bookmakers
    payday payday-loan payday-loans paydayloans cash-advance bad-credit-loans get-rich-quick make-money-fast
    warez keygens serialz crackz nulled cracked-software torrentz piratebay rapidshare-download
    spyware-download scareware clickbait linkfarm doorway-page buy-backlinks buy-followers
    replica-watches fake-watches replica-handbags fake-passport fake-id
    pornofilm pornofilme pornovideos sexfilme sexvideos sexkontakte sextreffen sexanzeigen hobbyhuren huren nutten
    bordell bordelle fickfilme ficken fickkontakte muschi titten erotikchat erotikshop telefonsex seitensprung
    gluecksspiel gluecksspiele glucksspiel spielautomaten spielhalle sportwetten wettanbieter wettbonus freispiele
    potenzmittel rezeptfrei ohne-rezept sofortkredit kredit-ohne-schufa
    pornographie pornographique porno-gratuit sexe-gratuit salope salopes branlette fellation sodomie partouze
    libertinage echangiste echangistes beurette nichons plan-cul plans-cul rencontre-sexe telephone-rose
    casino-en-ligne machines-a-sous machine-a-sous jeux-d-argent paris-sportifs pari-sportif tours-gratuits
    sans-ordonnance pharmacie-en-ligne credit-sans-justificatif
    pornografia pornografico putas prostitutas follando follar culonas tetonas mamadas corridas-faciales chochos
    sexo-gratis videos-porno videos-xxx contactos-sexuales lineas-eroticas tragamonedas tragaperras ruleta
    casino-en-linea casinos-en-linea apuestas-deportivas casa-de-apuestas casas-de-apuestas giros-gratis
    sin-receta farmacia-en-linea creditos-rapidos prestamos-rapidos
""".split()))
# Subjects that good pages write about as well.  In a host they are strict: a site's name says what it is for.
TOPIC_TERMS = tuple("""
    viagra cialis levitra sildenafil tadalafil xanax valium tramadol oxycontin phentermine ambien modafinil
    spam malware roulette blackjack baccarat
""".split())
TOPIC_WEIGHT = 1.5
# In all these languages an X beside a word for films or for adults is the rating of pornography.
STRICT_TERMS += tuple(f"{word}{mark}x" for mark in "-_" for word in (
    "films", "peliculas", "adult", "adults", "adulte", "adultes", "adulto", "adultos", "erwachsene"))
# Soft terms are common in good URLs too; their weights add up over distinct terms.
SOFT_TERMS = {term: weight for weight, terms in {
    1.5: """
        casino casinos kasino poker betting bets jackpot jackpots gambling gamble slots wager lottery bingo
        pills sex sexy sexual nude naked erotic erotica topless lingerie-models webcam-girls keygen escort
        wetten lotterie nackt nackte erotik erotisch sexkino tabletten-kaufen
        sexe nue nues erotique erotiques coquine coquines loterie pilules
        sexo desnuda desnudas erotico erotica apuestas loteria pastillas""",
    1.0: """
        pharmacy meds steroids botox weightloss diet-pills loan loans lender refinance debt forex bitcoin-profit
        adult adults dating hookup singles flirt webcam webcams hot-girls babes kinky sensual lust
        torrent torrents crack cracked serials hacked cheats cheap replica replicas counterfeit knockoff
        ads adserver popup popups popunder track tracker clicks backlinks followers
        apotheke kredit kredite schulden abnehmen billig billige dating-seite singleboerse partnersuche flirten
        raubkopie werbung gewinnspiel gewinnspiele
        pharmacie credit credits minceur maigrir rencontre rencontres celibataires adulte adultes contrefacon
        publicite pas-cher
        farmacia prestamo prestamos adelgazar citas solteras adulto adultos barato baratos barata baratas
        falsificado publicidad""",
    0.5: """
        free win winner winners bonus discount discounts prize prizes promo coupon coupons deals cash rich instant
        guaranteed unlimited farm
        gratis kostenlos gewinnen gewinn rabatt rabatte gutschein gutscheine schnaeppchen sofort
        gratuit gratuits gratuite gagner gagnant remise remises soldes cadeau cadeaux
        ganar ganador premio premios descuento descuentos oferta ofertas regalo regalos""",
}.items() for term in terms.split()}
SOFT_LIMIT = 2.0
SOFT_SEVERAL = 3  # so many distinct soft terms reject a URL whatever they weigh


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host and raw path; both empty for null and where there is no ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), LETTERS, LETTERS.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        named = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        out = F.when(fits, named).otherwise(out)
    return out


@lru_cache
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for t in terms:
        found.add_word(t, t)
    found.make_automaton()
    return found


def distinct_terms(url: str, terms: tuple[str, ...]) -> set[str]:
    """Terms that stand in ``url`` with no letter or digit on either side."""
    text = url.lower()
    hits = set()
    for end, term in _automaton(terms).iter(text):
        start = end - len(term)
        if not (start >= 0 and text[start].isalnum() or end + 1 < len(text) and text[end + 1].isalnum()):
            hits.add(term)
    return hits


def host_of(url: str) -> str:
    """The part that :func:`split_url` takes as the host, letters as they are."""
    return re.split("[/?#]", url.partition("://")[2], maxsplit=1)[0]


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), id_col: str = "page_id", url_col: str = "url",
               strict: Sequence[str] = STRICT_TERMS, soft: dict[str, float] = SOFT_TERMS,
               topics: Sequence[str] = TOPIC_TERMS,
               soft_limit: float = SOFT_LIMIT, soft_several: int = SOFT_SEVERAL) -> DataFrame:
    """``id_col, host, path, rule, verdict, strict_hits, soft_weight`` for every row.

    The longest fitting rule decides.  Where none fits, a URL is blocked if it
    holds a strict term, if its distinct soft terms weigh ``soft_limit`` or
    more, or if there are ``soft_several`` of them; a single soft term never
    suffices, and a term and its plural in -s are one.  ``topics`` are strict
    terms in the host and soft ones elsewhere.  A null or empty URL has
    no terms and is allowed.  Vocabulary and rules are settings, not data, and
    stay small.
    """
    soft = soft | dict.fromkeys(topics, TOPIC_WEIGHT)
    if soft and (max(soft.values()) >= soft_limit or soft_several < 2):
        raise ValueError("a single soft term would reach the limit")
    terms, strict, topics = (*strict, *soft), frozenset(strict), tuple(topics)
    schema = StructType([pages.schema[id_col], pages.schema[url_col], StructField("strict_hits", IntegerType()),
                         StructField("soft_hits", IntegerType()), StructField("soft_weight", DoubleType())])

    def run(batches):
        for batch in batches:
            hits = [distinct_terms(u, terms) if u else () for u in batch.column(1).to_pylist()]
            named = [distinct_terms(host_of(u), topics) if u and topics else () for u in batch.column(1).to_pylist()]
            weights = [{t.removesuffix("s"): soft[t] for t in sorted(h) if t in soft} for h in hits]
            yield pa.record_batch([*batch.columns, pa.array([sum(t in strict for t in h) + len(n) for h, n in zip(hits, named)],
                                                                pa.int32()),
                                   pa.array(map(len, weights), pa.int32()),
                                   pa.array([float(sum(w.values())) for w in weights], pa.float64())],
                                  schema.names)

    judged = pages.select(id_col, url_col).mapInArrow(run, schema)
    host, path = split_url(F.col(url_col))
    bad = ((F.col("strict_hits") > 0) | (F.col("soft_weight") >= soft_limit) | (F.col("soft_hits") >= soft_several))
    worded = F.when(bad, "block").otherwise("allow")
    return (judged.select(id_col, host.alias("host"), path.alias("path"), "strict_hits", "soft_hits", "soft_weight")
            .withColumn("hit", longest_rule(F.col("host"), F.col("path"), rules))
            .select(id_col, "host", "path", "hit.rule", F.coalesce("hit.verdict", worded).alias("verdict"),
                    "strict_hits", "soft_weight"))
