"""Load a directory's input tables and build the DataFrames shared by most jobs."""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from draftlake.models.base import WinModel
from draftlake.models.champion_index import ChampionIndex
from draftlake.models.neural import NeuralModel
from draftlake.models.synergy import SynergyModel
from draftlake.operators.datasets import load_splits
from draftlake.operators.examples import filter_valid_examples
from draftlake.operators.games import build_detailed_games
from draftlake.operators.picks import (
    union_sources,
    standardize_ladder_picks,
    standardize_pro_picks,
)
from draftlake.operators.vocabulary import (
    Vocabulary,
    find_nearest_spellings,
    unknown_names,
)
from draftlake.sources.csv_files import Paths, read_csv_records
from draftlake.sources.deliveries import delivered_records
from draftlake.sources.feeds import PRO
from draftlake.sources.store import Store
from draftlake.sources.tables import fingerprint_files, read_table, table_path


@dataclass(frozen=True)
class Inputs:
    """Lazily loads the input tables that a job needs.

    Models are loaded from `folder`, or from a training job's output in `model_dir`.
    Games are built from the picks, or read from the `publish_statistics` output in `games_dir`.
    Examples are read from `saved_examples`, or from a dataset job's splits in `dataset_dir`.
    """

    spark: SparkSession
    folder: str
    model_dir: str | None = None
    games_dir: str | None = None
    dataset_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.table("champions"), self.table("champion_aliases"))

    @cached_property
    def index(self) -> ChampionIndex:
        if self.dataset_dir:
            return ChampionIndex.of(
                Store(self.spark, self.dataset_dir).read("vocabulary")
            )
        return ChampionIndex.of(self.table("champions"))

    @cached_property
    def synergy_model(self) -> SynergyModel:
        if self.model_dir:
            return SynergyModel.from_table(self._trained("synergy_vectors"))
        return SynergyModel.from_table(self.table("champion_vectors"))

    @cached_property
    def neural_model(self) -> NeuralModel:
        if self.model_dir:
            return NeuralModel.from_tables(
                *map(self._trained, ("neural_vectors", "dense_layers"))
            )
        return NeuralModel.from_tables(
            self.table("champion_vectors"), self.table("dense_layers")
        )

    @property
    def models(self) -> dict[str, WinModel]:
        return {"synergy": self.synergy_model, "neural": self.neural_model}

    def picks(self) -> DataFrame:
        """Return the union of standardized picks from tournaments and all ladder regions."""
        pro_picks = standardize_pro_picks(self.table("pro_picks"))
        return union_sources(
            pro_picks, standardize_ladder_picks(self.table("ladder_picks"))
        )

    def games(self, *labels: str, with_bans: bool = False) -> DataFrame:
        """Return valid games from all sources, with details and the requested `GAME_LABELS`."""
        if self.games_dir:
            published_games = Store(self.spark, self.games_dir).read("games")
            return published_games if with_bans else published_games.drop("bans")
        picks = self.vocabulary.encode(self.picks())
        if with_bans:
            picks = self.vocabulary.encode(picks, "ban", into="ban_idx")
        return build_detailed_games(picks, labels)

    def ladder_games(self) -> DataFrame:
        """Return valid ladder games with details. Only ladder games have player ids."""
        if self.games_dir:
            return self.games().filter(col("source") != PRO)
        picks = standardize_ladder_picks(self.table("ladder_picks"))
        return build_detailed_games(self.vocabulary.encode(picks))

    def unknown_names(self) -> DataFrame:
        """Return the out-of-vocabulary champion names from both feeds."""
        return unknown_names(
            self.table("pro_picks"), self.table("ladder_picks"), self.vocabulary
        )

    def alias_suggestions(self) -> DataFrame:
        """Return each unknown name with its closest matching champion, if any."""
        return find_nearest_spellings(self.unknown_names(), self.vocabulary)

    def delivered_records(
        self, csv_files: Mapping[str, Paths] | None = None
    ) -> DataFrame:
        """Read records from each feed's CSV files, defaulting to the `delivered_files` table."""
        if csv_files:
            return read_csv_records(self.spark, csv_files)
        return delivered_records(self.table("delivered_files"))

    def fingerprint(self, **sources: Mapping[str, Paths] | Paths | None) -> str:
        """Fingerprint the files of the vocabulary and the named tables, or their override paths."""

        def flatten_paths(value: Mapping[str, Paths] | Paths) -> list[str]:
            if isinstance(value, Mapping):
                return [
                    path for nested in value.values() for path in flatten_paths(nested)
                ]
            return [value] if isinstance(value, str) else list(value)

        sources |= {"champions": None, "champion_aliases": None}
        paths = {
            name: override or table_path(self.folder, name)
            for name, override in sources.items()
        }
        return f"{fingerprint_files(self.spark, flatten_paths(paths))}:{zlib.crc32(repr(paths).encode())}"

    def all_examples(self) -> DataFrame:
        """Return the unfiltered examples. Dataset splits use `shuffle_rank` as `example_id`."""
        if self.dataset_dir:
            splits = load_splits(Store(self.spark, self.dataset_dir))
            return splits.withColumnRenamed("shuffle_rank", "example_id")
        return self.table("saved_examples")

    def examples(self) -> DataFrame:
        """Return the saved train and test examples that are valid for the vocabulary."""
        return filter_valid_examples(self.all_examples(), self.index)

    def examples_for(self, model: WinModel) -> DataFrame:
        """Return the saved train and test examples that `model` can score."""
        return filter_valid_examples(self.all_examples(), model.index)

    def _trained(self, name: str) -> DataFrame:
        return Store(self.spark, self.model_dir).read(name)
