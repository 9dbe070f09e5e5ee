"""Lexicon and modifier word lists for headline sentiment scoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom import schemas
from tickerloom.functions.parsing import finite_or_null
from tickerloom.runtime import filesystem
from tickerloom.runtime.session import create_small_df
from tickerloom.runtime.sizing import broadcast_if_small
from tickerloom.sources.tables import MissingInputError, read_table

# Single-word English modifiers from Hutto and Gilbert's VADER rules, by kind. Their lexicon file does not include them.
DEFAULT_MODIFIERS = {
    "booster": """
        absolutely amazingly awfully completely considerably decidedly deeply effing enormously entirely especially
        exceptionally extremely fabulously flippin flipping frickin fricking friggin frigging fucking fully greatly
        hella highly hugely incredibly intensely majorly more most particularly purely quite really remarkably so
        substantially thoroughly totally tremendously uber unbelievably unusually utterly very
    """,
    "dampener": """
        almost barely hardly kind-of kinda kindof less little marginally occasionally partly scarcely slightly
        somewhat sort-of sorta sortof
    """,
    "negator": """
        ain't aint aren't arent can't cannot cant couldn't couldnt daren't darent despite didn't didnt doesn't doesnt
        don't dont hadn't hadnt hasn't hasnt haven't havent isn't isnt mightn't mightnt mustn't mustnt needn't neednt
        neither never none nope nor not nothing nowhere oughtn't oughtnt rarely seldom shan't shant shouldn't shouldnt
        uh-uh uhuh wasn't wasnt weren't werent without won't wont wouldn't wouldnt
    """,
}


@dataclass(frozen=True, eq=False)
class WordTables:
    """Lookup tables: ``lexicon`` holds ``(token, valence)``; ``modifiers`` holds boosters, dampeners and negators."""

    lexicon: DataFrame
    modifiers: DataFrame

    def rated_words(self) -> DataFrame:
        """Return the lexicon entries with a finite, non-null valence."""
        return self.lexicon.filter(finite_or_null("valence").isNotNull())

    def modifier_lookup(self, token_col: str, kind_col: str) -> DataFrame:
        """Return the modifiers with the given column names for joining to corpus tokens, broadcast if small."""
        return broadcast_if_small(
            self.modifiers.select("token", "kind").toDF(token_col, kind_col)
        )


def read_word_tables(
    spark: SparkSession, lexicon_path: str, modifiers_path: str | None = None
) -> WordTables:
    """Read the lexicon and modifiers, using :data:`DEFAULT_MODIFIERS` if ``modifiers_path`` is not given."""
    if modifiers_path is None:
        rows = [
            (token, kind)
            for kind, tokens in DEFAULT_MODIFIERS.items()
            for token in tokens.split()
        ]
        modifiers_df = create_small_df(spark, rows, schemas.MODIFIERS)
    else:
        modifiers_df = read_table(spark, modifiers_path, schemas.MODIFIERS)
    return WordTables(read_lexicon(spark, lexicon_path), modifiers_df)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(token, valence)`` rows from a table or a ``.txt`` file in the published lexicon format.

    The text format is tab-separated with no header, and each line starts with a token and its valence. Duplicate
    tokens in the file are averaged, since they would otherwise be double-counted in every headline.
    """
    if not path.lower().endswith(".txt"):
        return read_table(spark, path, schemas.LEXICON)
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"There is no lexicon at {path}.")
    lexicon_df = spark.read.csv(path, schemas.LEXICON, sep="\t", quote="")
    return (
        lexicon_df.dropna().groupBy("token").avg("valence").toDF(*schemas.LEXICON.names)
    )
