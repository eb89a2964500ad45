FROM ${all_items} WHERE rejection_reason IS NULL AND status = 'completed'
