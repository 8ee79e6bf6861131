SELECT * FROM (${blacklist_entries})
