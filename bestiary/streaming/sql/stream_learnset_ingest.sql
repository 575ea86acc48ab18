SELECT form_id, version_group_id, move_id, learn_method, level, line_no FROM entries
