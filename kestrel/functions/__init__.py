from .columns import (covers, json_decode, json_encode, parse_lines,
                      processing_time, dsum, parse_reading, split_nonempty,
                      STRING_HASH_SQL, string_hash, strip, tumble_start, window_starts, words)

__all__ = ["covers", "json_decode", "json_encode", "parse_lines",
           "processing_time", "dsum", "parse_reading", "split_nonempty",
           "STRING_HASH_SQL", "string_hash", "strip", "tumble_start", "window_starts", "words"]
