SELECT regexp_replace(
           md5(array_to_string([length(part) || ':' || part FOR part IN ['passport', passport_num]], '')),
           '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS entry_id,
       blacklist_date, passport_num AS passport
FROM listed
