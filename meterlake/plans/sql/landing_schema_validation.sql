SELECT arrival_id, file_name, extra_columns, missing_columns, conforms, decision FROM decisions
