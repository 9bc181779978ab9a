"""Update processing: incremental loads, upserts, and change history for users and posts."""
