"""Stage tables that are updated incrementally as late and corrected data arrives, without a full rebuild."""
