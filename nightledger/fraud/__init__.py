"""The four fraud detection rules, with the reporting and case management built on them."""
