"""License detection: match notices to templates by TF-IDF cosine similarity, with folder-level inheritance.

A file's own notice takes precedence. A file without one inherits the license of the nearest ancestor folder
that contains a license file. Texts are matched map-side; only paths are shuffled.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import make_struct_array
from ratingflow.llm.frames import sliced_udf, stored, temp_column_name, expand_struct
from ratingflow.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from ratingflow.scaling.joins import skew_join
from ratingflow.scaling.sizing import repartition_if_small

UNRECOGNIZED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_][\w-]+)?(\.(txt|md|rst|lesser))?$"
)
# Capped because the templates are serialized into the task closure.
MAX_TEMPLATE_BYTES = 16 << 20
# A notice contains at least one of these stems; a multi-line header has one at least every few lines.
LEGAL_STEMS = "licen[cs]|copyright|rights reserved|released under|public domain|permission|warrant|distribut|cc.by|cc0"
MAX_LINES_BETWEEN_STEMS = 4


class TemplateIndex:
    """Inverted index of the templates as L2-normalized TF-IDF vectors over word unigrams and bigrams.

    A term's IDF decreases with the number of licenses that use it, and out-of-vocabulary terms get the
    minimum of 1. A file's result therefore doesn't depend on which other files are scanned.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]):
        if (
            not 0
            < sum(len(text.encode()) for _, text in templates)
            <= MAX_TEMPLATE_BYTES
        ):
            raise ValueError(
                f"The templates must have between 1 and {MAX_TEMPLATE_BYTES} bytes"
            )
        templates = sorted(templates)
        self._licenses = [spdx_id for spdx_id, _ in templates]
        license_term_pairs = {
            (spdx_id, term)
            for spdx_id, text in templates
            for term in _extract_terms(text)
        }
        n_licenses = len(set(self._licenses))
        self._idf = {
            term: 1 + math.log(n_licenses / n)
            for term, n in Counter(term for _, term in license_term_pairs).items()
        }
        postings = defaultdict(list)
        for template_idx, (_, text) in enumerate(templates):
            for term, weight in self._unit_vector(_extract_terms(text)).items():
                postings[term].append((template_idx, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    def nearest(self, passage: str) -> tuple[str, float, int]:
        """Return the closest template's license, its cosine similarity, and the passage's in-vocabulary term count."""
        cosines = np.zeros(len(self._licenses))
        n_known_terms = 0
        for term, weight in self._unit_vector(_extract_terms(passage)).items():
            if term in self._postings:
                template_indices, template_weights = self._postings[term]
                cosines[template_indices] += weight * template_weights
                n_known_terms += 1
        best_idx = int(cosines.round(9).argmax())
        return (
            self._licenses[best_idx],
            round(float(cosines[best_idx]), 9),
            n_known_terms,
        )

    def identify(
        self, passages: Iterable[str], min_cosine: float
    ) -> tuple[str, float] | None:
        """Return the best match's license and cosine similarity, or None if no passage reaches ``min_cosine``.

        Matches are ranked by their number of in-vocabulary terms. "All rights reserved" is only used as
        a fallback, since many open licenses start with that phrase.
        """

        def sort_key(match: tuple[str, float, int]) -> tuple:
            spdx_id, cosine, n_known_terms = match
            return spdx_id == ALL_RIGHTS_RESERVED, -n_known_terms, -cosine, spdx_id

        matches = [
            match
            for match in map(self.nearest, set(passages))
            if match[1] >= min_cosine
        ]
        return min(matches, key=sort_key)[:2] if matches else None

    def _unit_vector(self, terms: list[str]) -> dict[str, float]:
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, 1)
            for term, n in Counter(terms).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Detect each file's license from its ``repo``, repo-relative ``path`` and ``text``.

    Drops ``text`` and adds ``license``, the match's ``cosine``, ``evidence_path`` (the file that declares
    the license) and ``is_inherited``. All four are null if no evidence is found. The full text is searched
    for notices. A license file that matches no template gets 'NOASSERTION', which is inherited like any
    other license. If a folder has several license files, the highest cosine wins, with ties broken by
    license and then path. Every input row is returned, including duplicates. A null text has no notice,
    and a file with a null ``repo`` or ``path`` belongs to no folder.
    """
    folder_col = temp_column_name()
    match_col = temp_column_name()
    inherited_col = temp_column_name()
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    parent_parts = F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0)))
    is_license_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(LICENSE_FILE_PATTERN),
        F.lit(False),
    )
    match_udf = sliced_udf(
        partial(_match_files, TemplateIndex(templates), min_cosine),
        "license string, cosine double",
    )
    scanned = stored(
        repartition_if_small(files)
        .withColumn(match_col, match_udf(F.col("text").cast("binary"), is_license_file))
        .withColumn(
            folder_col,
            F.when(
                F.col("repo").isNotNull(),
                F.array_prepend(parent_parts, F.col("repo").cast("string")),
            ),
        )
        .drop("text")
    )
    file_evidence = F.col(match_col).withField("evidence_path", F.col("path"))
    folder_licenses = _resolve_folder_licenses(
        scanned.select(F.col(folder_col).alias("folder")).dropna().distinct(),
        scanned.filter(is_license_file).select(
            F.col(folder_col).alias("folder"), file_evidence.alias("evidence")
        ),
    )
    evidence = F.coalesce(
        F.when(
            file_evidence["license"].isNotNull(),
            file_evidence.withField("is_inherited", F.lit(False)),
        ),
        F.col(inherited_col).withField("is_inherited", F.lit(True)),
    )
    joined = skew_join(
        scanned, stored(folder_licenses.toDF(folder_col, inherited_col)), folder_col
    )
    return expand_struct(joined, evidence).drop(folder_col, match_col, inherited_col)


def extract_candidate_notices(text: str) -> Iterator[str]:
    """Yield candidate notices: each header block, line and sentence that matches ``LEGAL_STEMS``.

    Each matching line is also yielded with the next line, where the version often follows a license title.
    """
    has_stem = re.compile(LEGAL_STEMS).search
    lines = text.lower().splitlines()
    match_indices = [line_idx for line_idx, line in enumerate(lines) if has_stem(line)]
    block_start = None
    for line_idx, next_match_idx in pairwise([*match_indices, math.inf]):
        yield from (lines[line_idx], "\n".join(lines[line_idx : line_idx + 2]))
        yield from filter(has_stem, re.split(r"[.!?]\s+(?!\d)", lines[line_idx]))
        block_start = line_idx if block_start is None else block_start
        if next_match_idx - line_idx > MAX_LINES_BETWEEN_STEMS:
            yield "\n".join(lines[block_start : line_idx + 1])
            block_start = None


def _resolve_folder_licenses(folders: DataFrame, license_files: DataFrame) -> DataFrame:
    """Return each folder's evidence from the nearest license file in that folder or its ancestors."""
    sort_key = F.struct(
        -F.col("evidence.cosine"), "evidence.license", "evidence.evidence_path"
    )
    best_per_folder = license_files.groupBy(F.col("folder").alias("ancestor")).agg(
        F.min_by("evidence", sort_key).alias("evidence")
    )
    depths = folders.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size("folder")))
    )
    ancestors = stored(
        depths.withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    )
    return (
        skew_join(ancestors, stored(best_per_folder), "ancestor", "inner")
        .groupBy("folder")
        .agg(F.max_by("evidence", "depth"))
    )


def _extract_terms(text: str) -> list[str]:
    words = re.findall(
        r"\d+(?:\.\d+)*|[^\W\d_]+", text.lower().replace("licence", "license")
    )
    return [*words, *map(" ".join, pairwise(words))]


def _match_files(
    index: TemplateIndex, min_cosine: float, texts: pa.Array, is_license_file: pa.Array
) -> pa.Array:
    licenses = [None] * len(texts)
    cosines = [None] * len(texts)
    has_stem = pc.match_substring_regex(texts, LEGAL_STEMS, ignore_case=True).fill_null(
        False
    )
    identify_cached = cache(index.identify)
    for row in np.flatnonzero(pc.or_(has_stem, is_license_file)):
        text = (texts[row].as_py() or b"").decode(errors="replace")
        is_license = is_license_file[row].as_py()
        match = identify_cached(
            frozenset(
                [*extract_candidate_notices(text), text]
                if is_license
                else extract_candidate_notices(text)
            ),
            min_cosine,
        )
        licenses[row], cosines[row] = match or (
            (UNRECOGNIZED, 0.0) if is_license else (None, None)
        )
    return make_struct_array(
        license=pa.array(licenses, pa.string()), cosine=pa.array(cosines, pa.float64())
    )
