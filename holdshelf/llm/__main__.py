from holdshelf.llm import queries
from holdshelf.llm.cli import main

if __name__ == "__main__":
    main(
        queries.fertility_verdicts,
        queries.quality_scores,
        queries.predicted_languages,
        queries.near_copy_groups,
        queries.repeated_passages,
        queries.benchmark_overlap,
        queries.personal_data_spans,
        queries.token_counts,
        queries.sampled_pieces,
        queries.shuffled_shards,
    )
