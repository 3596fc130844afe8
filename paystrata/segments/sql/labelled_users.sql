-- uses: label_segments
SELECT user_id, segment_id, segment_label FROM score_saved_model JOIN label_segments USING (segment_id)
