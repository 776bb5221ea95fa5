-- The ids of the app list file.
-- uses: leading_ids
SELECT record_seq, id AS appid FROM leading_ids WHERE file_name = 'game_list.csv'
