-- uses: merge_later_pulls
SELECT * FROM merge_later_pulls WHERE row_source != 'kept'
