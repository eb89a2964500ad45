SELECT orphan_items FROM ${all_figures}
