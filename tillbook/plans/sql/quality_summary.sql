FROM finding_count
