select line_id, batch_id, raw_line, reason from {loads/checked_lines} where reason is not null
