from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm.exact_duplicates import group_exact_duplicates, remember_texts, sha256_digest
from tests.llm.corpus import ODD_TEXTS, SCHEMA, documents


def expected(texts):
    same = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    groups = {}
    for i, t in enumerate(same):
        groups.setdefault(t, []).append(i)
    return {i: (groups[t][-1], len(groups[t]), groups[t][-1] == i, hashlib.sha256(t.encode()).hexdigest())
            for i, t in enumerate(same)}


@pytest.mark.parametrize("digest", [sha256_digest, lambda text: F.crc32(text.cast("binary")) % 3])
def test_groups_over_several_batches(spark, scratch_dir, digest):
    """A weak digest puts different texts together; only their full content parts them."""
    texts = ODD_TEXTS + ["Same TEXT É", "same text É", "same text é"] * 3 + ODD_TEXTS
    documents(spark, texts).write.parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
    groups = remember_texts(stream, f"{scratch_dir}/work", digest)
    rows = group_exact_duplicates(spark.read.parquet(f"{scratch_dir}/in"), groups, digest).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected(texts)


def test_empty_table(spark, scratch_dir):
    documents(spark, []).write.parquet(f"{scratch_dir}/in")
    groups = remember_texts(spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/in"), f"{scratch_dir}/work")
    assert group_exact_duplicates(documents(spark, []), groups).count() == 0
